import math
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from ebbtide.functions.graphs import connected_components
from ebbtide.operators import correlation, correlation_sql, models, robustness, signals
from ebbtide.operators.signals_sql import LAGGED_ROWS_SQL, SIGNAL_SERIES_SQL
from ebbtide.settings import AS_OF, HOLDOUT_START, Settings
from tests.helpers import (
    assert_matches_sql,
    make_bar,
    closes_from_log_returns,
    make_daily_bars,
    days_ago,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

ZIGZAG_CLOSES = [100.0, 102.0, 100.0, 101.0, 99.0, 100.0]


def test_signal_is_opposite_to_previous_return(spark, tmp_path):
    raw_bars = make_daily_bars("A", ZIGZAG_CLOSES) + make_daily_bars(
        "FLAT", [5.0, 6.0, 6.0, 6.0]
    )
    series = signals.signal_series(
        spark, write_tables(tmp_path, raw_bars=raw_bars[::-1])
    )
    series = series.toPandas().sort_values("et_date")

    zigzag = series[series.symbol == "A"]
    flat = series[series.symbol == "FLAT"]
    assert list(zigzag.signal) == [1, 1, -1, 1, -1, 1]
    assert list(zigzag.long_only_signal) == [1, 1, 0, 1, 0, 1]
    assert list(zigzag.trade_log_return) == pytest.approx(
        [math.nan, 0.019803, 0.019803, 0.009950, 0.020001, 0.010050],
        abs=1e-6,
        nan_ok=True,
    )
    assert list(flat.signal) == [1, 1, -1, 1]
    assert math.copysign(1, flat.trade_log_return.iloc[2]) == 1


def test_edge_gate_requires_mean_reversion_in_and_out_of_sample(spark, tmp_path):
    alternating = [0.01, -0.01] * 50
    trending = ([-0.01] * 5 + [0.01] * 5) * 10
    closes_by_symbol = {
        "FADES": closes_from_log_returns(alternating[:76] + trending[:24]),
        "REVERTS": closes_from_log_returns(alternating),
        "SHORT": ZIGZAG_CLOSES,
        "SINGLE": [5.0],
        "TRENDS": closes_from_log_returns(trending),
    }
    raw_bars = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in make_daily_bars(symbol, closes)
    ]
    data_dir = write_tables(tmp_path, raw_bars=raw_bars)

    summary = {
        row.symbol: row for row in signals.backtest_summary(spark, data_dir).collect()
    }

    assert [symbol for symbol, row in summary.items() if row.edge_holds] == ["REVERTS"]
    assert all(summary[symbol].any_pass for symbol in closes_by_symbol)
    short_history = summary["SHORT"]
    assert (
        short_history.n_trades,
        short_history.win_rate,
        short_history.gross_return,
        short_history.annual_sharpe,
    ) == (pytest.approx((5, 1.0, 0.082861, 46.753930), abs=1e-6))
    assert summary["SINGLE"][2:7] == (0, 0.0, 0.0, 0.0, 0.0)
    splits = collect_sorted_rows(
        signals.edge_gate(spark, data_dir), "symbol", "n_in", "n_out"
    )
    assert ("REVERTS", 74, 25) in splits


def test_settings_control_sample_split_and_annualization(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_bars=make_daily_bars("A", ZIGZAG_CLOSES))
    settings = Settings(in_sample_share=0.5, periods_per_year=365)

    row = signals.backtest_summary(spark, data_dir, settings=settings).first()

    assert row.edge_holds
    assert row.annual_sharpe == pytest.approx(row.daily_sharpe * math.sqrt(365))


@pytest.mark.parametrize("name", ["in_sample_share", "starting_capital"])
def test_invalid_settings_raise_value_error(name):
    with pytest.raises(ValueError, match=name):
        Settings(**{name: 0.0})


def test_edge_gate_plan_has_two_shuffles(spark, sample_dir, capsys):
    signals.edge_gate(spark, sample_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    returns_by_period = defaultdict(list)
    for row in run_sql(SIGNAL_SERIES_SQL, data_dir).to_pylist():
        if row["trade_log_return"] is not None:
            for period in ("all", f"{row['et_date']:%Y-%m}"):
                returns_by_period[period].append(row["trade_log_return"])

    estimates = robustness.trade_return_quantiles(spark, data_dir).collect()

    assert {row.period: row.n for row in estimates} == {
        key: len(returns_by_period[key]) for key in returns_by_period
    }
    for row in estimates:
        values = np.array(returns_by_period[row.period])
        rank_tolerance = 0.001 * row.n + 1
        for name, quantile in robustness.RETURN_QUANTILES.items():
            min_rank = (values < row[name] - 1e-12).sum() + 1
            max_rank = (values <= row[name] + 1e-12).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * row.n
                <= max_rank + rank_tolerance
            )


def test_bootstrap_matches_naive_resampling_and_is_deterministic(spark, tmp_path):
    rng = np.random.default_rng(5)
    log_returns = {f"S{n}": rng.standard_t(2, n) / 100 for n in [*range(29, 70), 400]}
    log_returns |= {
        "FLAT": [0.0] * 40,
        "STEADY": [-0.01] * 40,
        "SPIKE": [0.0] * 200 + [0.1],
    }
    raw_bars = [
        row
        for name in log_returns
        for row in make_daily_bars(name, closes_from_log_returns(log_returns[name]))
    ]
    data_dir = write_tables(tmp_path / "forward", raw_bars=raw_bars)

    intervals = collect_sorted_rows(robustness.sharpe_bootstrap(spark, data_dir))

    assert {row[0] for row in intervals} == log_returns.keys() - {"S29"}
    series = (
        run_sql(SIGNAL_SERIES_SQL, data_dir)
        .to_pandas()
        .dropna(subset="trade_log_return")
    )
    for symbol, n_trades, _, low, high in intervals:
        trade_returns = series[series.symbol == symbol].trade_log_return
        resamples = rng.choice(np.sort(trade_returns), (20_000, n_trades))
        stddev = resamples.std(axis=1, ddof=1)
        sharpe = (
            resamples.mean(axis=1) / np.where(stddev > 1e-12, stddev, np.inf) * 252**0.5
        )
        bounds = np.quantile(sharpe, [0.02, 0.08, 0.92, 0.98]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3], symbol

    reversed_dir = write_tables(tmp_path / "backward", raw_bars=raw_bars[::-1])
    assert (
        collect_sorted_rows(robustness.sharpe_bootstrap(spark, reversed_dir))
        == intervals
    )


def test_pooled_model_matches_maximum_likelihood_fit(spark, data_dir, output_dir):
    examples = run_sql(LAGGED_ROWS_SQL, data_dir).to_pandas()
    features = np.column_stack([np.ones(len(examples)), examples.lag_return])
    labels = (examples.log_return > 0).to_numpy()
    is_train = examples.et_date < HOLDOUT_START
    coefficients, x = np.zeros(2), features[is_train]
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ (labels[is_train] - p)
        )
    p = 1 / (1 + np.exp(-features[~is_train] @ coefficients))
    expected_loss = -np.log(np.where(labels[~is_train], p, 1 - p)).mean()

    predictions = models.pooled_direction_model(spark, data_dir, output_dir).toPandas()

    assert len(predictions) == (~is_train).sum()
    loss = -np.log(
        np.where(predictions.went_up, predictions.p_up, 1 - predictions.p_up)
    ).mean()
    assert loss == pytest.approx(expected_loss, abs=1e-4)
    saved_model = LogisticRegressionModel.load(
        f"{output_dir}/direction_model/as_of={AS_OF}"
    )
    assert saved_model.coefficients[0] == pytest.approx(coefficients[1], rel=0.01)


def test_pooled_model_predicts_equal_probabilities_without_training_rows(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, raw_bars=make_daily_bars("A", ZIGZAG_CLOSES))
    predictions = models.pooled_direction_model(
        spark, data_dir, holdout_start=days_ago(30)
    )
    assert collect_sorted_rows(predictions, "p_up") == [(0.5,)] * 4


def test_pairs_and_clusters_are_independent_of_block_size(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(correlation, "MAX_BLOCK_SIZE", 7)
    pairs = correlation.correlated_pairs(spark, sample_dir)
    assert_matches_sql(pairs, correlation_sql.CORRELATED_PAIRS_SQL, sample_dir)
    clusters = correlation.correlation_clusters(spark, sample_dir)
    assert_matches_sql(clusters, correlation_sql.CORRELATION_CLUSTERS_SQL, sample_dir)
    assert not pairs.isEmpty()


def make_tile_batch(
    prefix: str, returns: np.ndarray, is_left: bool, is_right: bool
) -> pa.RecordBatch:
    n_symbols, n_days = returns.shape
    return pa.record_batch(
        {
            "symbol": [f"{prefix}{n:05d}" for n in range(n_symbols)],
            "days": [np.arange(n_days)] * n_symbols,
            "returns": list(returns),
            "is_left": [is_left] * n_symbols,
            "is_right": [is_right] * n_symbols,
        }
    )


def test_tile_clustering_does_not_materialize_right_side():
    rng = np.random.default_rng(7)
    left = rng.normal(0, 0.01, (100, 250))
    right = rng.normal(0, 0.01, (20_000, 250))
    right[5], right[-1] = left[3], left[3] + left[4] / 2
    tile = [
        make_tile_batch("L", left, True, False),
        make_tile_batch("R", right, False, True),
    ]
    calendar = correlation._Calendar(np.arange(250), np.ones(250, bool))

    tracemalloc.start()
    edges = correlation._link_connected_symbols(
        correlation._iter_correlated_pairs(tile, calendar, 60, 0.7)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert edges.to_pydict() == {
        "symbol": ["R00005", "R19999"],
        "root": ["L00003", "L00003"],
    }
    assert peak_bytes < right.nbytes / 2


def test_dense_tile_yields_unique_pairs_in_bounded_batches():
    rng = np.random.default_rng(8)
    returns = rng.normal(0, 0.01, 70) + rng.normal(0, 0.005, (900, 70))
    tile = make_tile_batch("S", returns, True, True).to_struct_array()
    batches = [
        pa.RecordBatch.from_struct_array(chunk) for chunk in (tile[:50], tile[50:])
    ]
    calendar = correlation._Calendar(np.arange(70), np.ones(70, bool))

    pair_batches = list(correlation._iter_correlated_pairs(batches, calendar, 60, 0.7))

    assert max(map(len, pair_batches)) <= correlation.PAIR_BATCH_SIZE
    pairs = pa.Table.from_batches(pair_batches).to_pandas()
    row_idx, col_idx = (
        pairs[name].str[1:].astype(int) for name in ("symbol", "partner")
    )
    expected_corr = np.corrcoef(returns)
    pair_counts = np.zeros((900, 900), int)
    np.add.at(
        pair_counts, (np.minimum(row_idx, col_idx), np.maximum(row_idx, col_idx)), 1
    )
    assert np.array_equal(pair_counts, np.triu(expected_corr >= 0.7, 1))
    assert np.allclose(
        pairs.correlation, expected_corr[row_idx, col_idx], rtol=0, atol=1e-12
    )


def test_long_chain_forms_one_connected_component(spark):
    chain = [f"c{n:03d}" for n in np.random.default_rng(1).permutation(200)]
    pairs = [*zip(chain, chain[1:]), ("x", "z"), ("y", "z"), ("y", "z")]
    edges = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "symbol string, root string"
    )

    roots = collect_sorted_rows(connected_components(edges, "symbol"), "symbol", "root")

    assert roots == [(name, "c000") for name in sorted(chain)[1:]] + [
        ("y", "x"),
        ("z", "x"),
    ]


def test_correlated_pairs_handle_missing_outliers_and_isolated_old_bar(spark, tmp_path):
    rng = np.random.default_rng(5)
    market_returns = rng.normal(0, 0.01, 200)
    raw_bars = []
    for i in range(40):
        closes = closes_from_log_returns(
            market_returns + rng.standard_t(3, 200) * 0.0035
        )
        missing_idx = rng.choice(200, i % 9, replace=False)
        raw_bars += np.delete(make_daily_bars(f"S{i}", closes), missing_idx).tolist()
    raw_bars += [make_bar(symbol, days_ago(1_500), 60.0) for symbol in ("S0", "S9")]
    data_dir = write_tables(tmp_path, raw_bars=raw_bars)

    pairs = correlation.correlated_pairs(spark, data_dir)

    assert_matches_sql(pairs, correlation_sql.CORRELATED_PAIRS_SQL, data_dir)
    pair_rows = collect_sorted_rows(pairs, "symbol_a", "symbol_b", "n_days")
    assert ("S0", "S9", 201) in pair_rows and 100 < len(pair_rows) < 700
