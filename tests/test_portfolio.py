import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.functions.skew import salted_join
from ebbtide.operators import portfolio, portfolio_sql
from ebbtide.operators.signals_sql import SIGNAL_SERIES_SQL
from ebbtide.settings import HOLDOUT_START
from tests.helpers import (
    make_account,
    assert_matches_sql,
    closes_from_log_returns,
    make_daily_bars,
    days_ago,
    make_universe_rows,
    collect_sorted_rows,
    run_sql,
    weight,
    write_tables,
)


def test_weights_are_equal_or_explicit_and_never_normalized(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(n) for n in (1, 2, 3, 4)],
        universe=make_universe_rows(1, "A", "B", "B", "C")
        + make_universe_rows(2, "A", "B")
        + make_universe_rows(3, "A", "B"),
        weights=[
            *[weight(2, "A", value) for value in (math.nan, 0.4)],
            *[
                weight(3, *entry)
                for entry in [("A", -0.1), ("B", None), ("b", 0.5), ("C", 0.75)]
            ],
        ],
    )

    assert collect_sorted_rows(portfolio.resolve_weights(spark, data_dir)) == [
        (1, "A", 0.25, "equal"),
        (1, "B", 0.25, "equal"),
        (1, "C", 0.25, "equal"),
        (2, "A", 0.4, "given"),
        (2, "B", 0.0, "none"),
    ]
    assert collect_sorted_rows(portfolio.weight_violations(spark, data_dir)) == [
        (3, "bad_weight", "A", None),
        (3, "sum_above_one", None, pytest.approx(1.15)),
        (3, "unknown_symbol", "C", None),
        (4, "empty_universe", None, None),
    ]


def test_weight_of_symbol_with_missing_bar_is_held_in_cash(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(1)],
        universe=make_universe_rows(1, "A", "B"),
        weights=[weight(1, "A", 0.5), weight(1, "B", 0.25)],
        raw_bars=make_daily_bars("A", [120, 132, 110], days_ago(2))
        + make_daily_bars("B", [100, 80, 64]),
    )

    equity_curve = collect_sorted_rows(
        portfolio.portfolio_equity(spark, data_dir), "et_date", "equity"
    )

    assert [equity for _, equity in equity_curve] == pytest.approx(
        [50_000, 52_500, 55_125, 52_368.75]
    )


def test_salting_hot_symbols_does_not_change_stats(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(portfolio, "HOLDERS_PER_SLICE", 3)
    stats_df = portfolio.portfolio_stats(spark, sample_dir)
    assert_matches_sql(stats_df, portfolio_sql.PORTFOLIO_STATS_SQL, sample_dir)


def test_attribution_explodes_and_shuffles_daily_rows_once(
    spark, sample_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    recorded_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        recorded_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    recorded_dfs.append(portfolio.portfolio_attribution(spark, sample_dir))

    plans = [
        df.select("*")._jdf.queryExecution().executedPlan().toString()
        for df in recorded_dfs
    ]
    (daily_plan,) = [plan for plan in plans if "et_date" in plan]
    assert daily_plan.count("Generate inline(days") == 1
    assert daily_plan.count("Exchange hashpartitioning(account_id") == 1


def test_splitting_accounts_into_chunks_does_not_change_attribution(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(portfolio, "HOLDINGS_PER_STRETCH", 1)
    attribution_df = portfolio.portfolio_attribution(spark, data_dir)
    assert_matches_sql(
        attribution_df, portfolio_sql.PORTFOLIO_ATTRIBUTION_SQL, data_dir, 1e-6
    )


def test_attribution_handles_duplicate_accounts_and_null_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=[
            make_account(1),
            make_account(1),
            make_account(2),
            make_account(None),
        ],
        universe=make_universe_rows(1, "A")
        + make_universe_rows(2, "A", None)
        + make_universe_rows(None, "A"),
        raw_bars=make_daily_bars("A", [100.0, 110.0, 99.0])
        + make_daily_bars(None, [1.0, 2.0, 3.0]),
    )

    # Trading A returns 1/10 and then 1/9. A duplicated account holds the position twice.
    duplicate_account_pnl = pytest.approx(2 * (5_000 + 60_000 / 9))
    assert collect_sorted_rows(portfolio.portfolio_attribution(spark, data_dir)) == [
        (1, "A", 1.0, 6, duplicate_account_pnl),
        (1, "A", 1.0, 6, duplicate_account_pnl),
        (2, None, 0.5, 0, 0.0),
        (2, "A", 0.5, 3, pytest.approx(2_500 + 52_500 * 0.5 / 9)),
    ]


def test_attribution_handles_empty_tables(spark, tmp_path):
    assert (
        portfolio.portfolio_attribution(spark, write_tables(tmp_path)).collect() == []
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(3_000).withColumn(
        "key", F.greatest(F.col("id") - 2_000, F.lit(0))
    )
    lookup_df = session.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )

    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], "id", rows_per_slice=20, how="left"
    )

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (750,)


def assert_weights_are_optimal(fitted_pdf, data_dir: str) -> None:
    """Assert that the fitted weights maximize log growth over the training period.

    Log growth is concave, so the largest directional derivative toward any single asset bounds
    the optimality gap.
    """
    signals_pdf = run_sql(SIGNAL_SERIES_SQL, data_dir).to_pandas()
    long_only_accounts = run_sql(
        "SELECT account_id FROM accounts WHERE long_only", data_dir
    )
    for account_id, account_pdf in fitted_pdf.groupby("account_id"):
        long_only = account_id in long_only_accounts["account_id"].to_pylist()
        log_returns = signals_pdf[signals_pdf.symbol.isin(account_pdf.symbol)].pivot(
            index="et_date",
            columns="symbol",
            values="long_only_return" if long_only else "trade_log_return",
        )
        simple_returns = np.expm1(
            log_returns.reindex(columns=account_pdf.symbol).fillna(0.0).to_numpy(float)
        )
        train_mask = log_returns.index < HOLDOUT_START
        weights = account_pdf.new_weight.to_numpy()
        growth_factors = 1 + simple_returns @ weights

        gradient = (1 / growth_factors[train_mask]) @ simple_returns[train_mask]
        assert max(0, gradient.max()) - gradient @ weights <= 1e-4
        assert weights.min() >= 0 and weights.sum() <= 1 + 1e-9
        assert not weights[~simple_returns[train_mask].any(axis=0)].any()
        assert np.allclose(
            account_pdf.train_growth,
            np.log(growth_factors[train_mask]).sum(),
            rtol=0,
            atol=1e-9,
        )
        assert np.allclose(
            account_pdf.test_growth,
            np.log(growth_factors[~train_mask]).sum(),
            rtol=0,
            atol=1e-9,
        )


def test_fitted_weights_maximize_log_growth(spark, data_dir):
    fitted_pdf = portfolio.fit_portfolio_weights(spark, data_dir).toPandas()

    resolved_pdf = run_sql(portfolio_sql.RESOLVED_WEIGHTS_SQL, data_dir).to_pandas()
    assert sorted(
        zip(fitted_pdf.account_id, fitted_pdf.symbol, fitted_pdf.old_weight)
    ) == sorted(zip(resolved_pdf.account_id, resolved_pdf.symbol, resolved_pdf.weight))
    assert_weights_are_optimal(fitted_pdf, data_dir)


def test_fit_is_optimal_for_account_with_too_many_symbols_for_one_task(spark, tmp_path):
    rng = np.random.default_rng(3)
    symbols = [f"S{n:03d}" for n in range(200)]
    raw_bars = [
        row
        for symbol in symbols
        for row in make_daily_bars(
            symbol, closes_from_log_returns(rng.normal(0, 0.3, 220))
        )
    ]
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(1), make_account(2)],
        universe=make_universe_rows(1, *[f"GONE{n}" for n in range(70)], *symbols)
        + make_universe_rows(2, *symbols[:3]),
        raw_bars=raw_bars,
    )

    fitted_pdf = portfolio.fit_portfolio_weights(spark, data_dir).toPandas()

    assert len(fitted_pdf) == 273 and (fitted_pdf.new_weight > 0).sum() > 4
    assert_weights_are_optimal(fitted_pdf, data_dir)
