"""Job tests using small inputs with hand-computed results. Price changes are log returns."""

import math
from datetime import date
from pathlib import Path

import pytest

from ebbtide.operators import (
    exposure,
    fills,
    launches,
    models,
    performance,
    portfolio,
    rebalance,
    robustness,
    signals,
)
from ebbtide.settings import AS_OF
from ebbtide.sources import bars
from tests.helpers import (
    make_account,
    assert_same_rows,
    make_asset,
    make_bar,
    closes_from_log_returns,
    make_daily_bars,
    days_ago,
    make_run_request,
    make_universe_rows,
    new_york_time,
    make_order,
    make_position,
    make_run_record,
    session,
    make_snapshot,
    weight,
    write_tables,
)

# Seven bars, from seven days ago to yesterday. The six trades return 2, 1, 3, 2, -1 and 4 percent.
LOG_RETURNS = [0.02, -0.01, 0.03, -0.02, -0.01, 0.04]


def assert_rows(result_df, *expected: tuple) -> None:
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


@pytest.fixture(scope="module")
def one_symbol(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("one_symbol"),
        raw_bars=make_daily_bars("A", closes_from_log_returns(LOG_RETURNS)),
        accounts=[make_account(1)],
        universe=make_universe_rows(1, "A") + make_universe_rows(2, "A", "typo"),
    )


def test_coverage_flags_a_symbol_without_bars(spark, one_symbol):
    assert_rows(
        bars.bar_coverage(spark, one_symbol),
        ("A", 2, 7, days_ago(7), days_ago(1), True),
        ("typo", 1, 0, None, None, False),
    )


def test_null_lagged_return_is_bucketed_as_down_but_excluded_from_samples(
    spark, one_symbol
):
    assert_rows(
        signals.direction_buckets(spark, one_symbol),
        ("A", -1, 4, 0.08, 0.02),
        ("A", 1, 2, -0.03, -0.015),
    )
    assert_rows(
        signals.sample_buckets(spark, one_symbol),
        ("A", "in", -1, 1, 0.03, 0.03),
        ("A", "in", 1, 2, -0.03, -0.015),
        ("A", "out", -1, 2, 0.03, 0.015),
        ("A", "full", -1, 3, 0.06, 0.02),
        ("A", "full", 1, 2, -0.03, -0.015),
    )


def test_cumulative_returns_and_portfolio_stats(spark, one_symbol):
    running_totals = [None, 0.02, 0.03, 0.06, 0.08, 0.07, 0.11]
    assert_rows(
        signals.cumulative_returns(spark, one_symbol),
        *[
            ("A", days_ago(7 - n), total, n == 5)
            for n, total in enumerate(running_totals)
        ],
    )
    # Including the first day's zero, the percent returns sum to 11 and their squares to 35.
    sharpe = 11 / 7 / math.sqrt((35 - 11**2 / 7) / 6)
    assert_rows(
        portfolio.portfolio_stats(spark, one_symbol),
        (1, 7, 5 / 7, math.expm1(0.11), sharpe, sharpe * math.sqrt(252)),
    )


def test_flip_rule_goes_flat_on_every_other_signal_reversal(spark, one_symbol):
    metrics_df = robustness.flip_rule_backtest(spark, one_symbol)
    assert_rows(
        metrics_df.select("n_flat", "gross_return", "ideal_return"),
        (2, math.expm1(0.02 + 0.03 - 0.01 + 0.04), math.expm1(0.11)),
    )


def test_rolling_edge_is_lost_when_return_after_down_days_turns_negative(
    spark, one_symbol
):
    assert_rows(
        robustness.rolling_edge_monitor(spark, one_symbol, window_bars=2),
        ("A", days_ago(4), 0.03, -0.01, True, False),
        ("A", days_ago(3), 0.03, -0.02, True, False),
        ("A", days_ago(2), -0.01, -0.02, False, True),
        ("A", days_ago(1), 0.015, None, False, False),
    )


def test_sweep_passes_only_where_both_samples_have_an_up_day(spark, one_symbol):
    assert_rows(
        robustness.parameter_sweep(
            spark, one_symbol, lookbacks=[1], split_percents=[50, 75]
        ),
        ("A", 1, 50, 2, 3, True, math.expm1(0.04), math.expm1(0.05)),
        ("A", 1, 75, 3, 2, False, math.expm1(0.06), math.expm1(0.03)),
    )


def test_horizon_edge_detects_daily_mean_reversion_and_weekly_momentum(spark, tmp_path):
    # Monday and Friday closes. Friday-to-Friday returns are 3, 2, -1 and -3 percent.
    days = [days_ago(age) for age in (32, 29, 25, 22, 18, 15, 11, 8, 4)]
    closes = closes_from_log_returns(
        [-0.10, 0.13, -0.10, 0.12, -0.10, 0.09, -0.10, 0.07]
    )
    raw_bars = [make_bar("A", day, close) for day, close in zip(days, closes)]
    assert_rows(
        robustness.horizon_edge(spark, write_tables(tmp_path, raw_bars=raw_bars)),
        ("A", "day", 7, 0.1025, -0.10, "reverting"),
        ("A", "week", 3, -0.03, 0.005, "momentum"),
        ("A", "month", 0, None, None, "neither"),
    )


def test_models_recover_exact_coefficients_without_lookahead(spark, tmp_path):
    # Each return is 0.01 - 0.5 * the previous return. The last two are in January.
    log_returns = [0.18, -0.08, 0.05, -0.015, 0.0175, 0.00125, 0.009375]
    raw_bars = make_daily_bars(
        "A", closes_from_log_returns(log_returns), last_day=date(2026, 1, 2)
    )
    data_dir = write_tables(tmp_path, raw_bars=raw_bars)

    baseline_rmse = math.hypot(0.00125, 0.009375) / math.sqrt(2)
    assert_rows(
        models.lag_regression(spark, data_dir, min_train_rows=4),
        ("A", 4, 2, -0.5, 0.01, 0.0, baseline_rmse, math.expm1(0.010625)),
    )
    assert_rows(
        models.walk_forward_regression(spark, data_dir, min_train_rows=4),
        ("A", date(2026, 1, 1), 4, -0.5, 0.01, 0.00125, 0.00125),
        ("A", date(2026, 1, 2), 4, -0.5, 0.01, 0.009375, 0.009375),
    )
    assert_rows(
        robustness.walk_forward_validation(spark, data_dir, min_train_rows=4),
        ("A", date(2026, 1, 1), 4, 2, True, False, math.expm1(-0.010625)),
    )


def test_bar_quality_audit_gaps_and_signal_revisions(spark, tmp_path):
    raw_bars = [
        make_bar("A", days_ago(6), 100.0, low=101.0),
        make_bar("A", days_ago(5), 110.0),
        make_bar("A", days_ago(5), 80.0),
        make_bar("A", days_ago(4), None),
        *[make_bar("A", days_ago(1), 100.0) for _ in range(2)],
    ]
    sessions = [session(days_ago(age)) for age in (5, 4, 2, 1)]
    data_dir = write_tables(tmp_path, raw_bars=raw_bars, market_sessions=sessions)

    assert_rows(bars.bar_quality_audit(spark, data_dir), ("A", 6, 1, 3, 2, 1, 1, 1, 1))
    assert_rows(
        bars.bar_gaps(spark, data_dir),
        ("A", days_ago(5), days_ago(1), days_ago(4), days_ago(2), 2, math.log(1.25)),
    )
    # Both versions are long during the price drop. The original close then signals short,
    # while the revised close signals long.
    assert_rows(
        robustness.signal_revisions(spark, data_dir), ("A", 3, 1, 1, 0.0, -0.36)
    )


def test_missed_sessions_report_reason_and_streak_length(spark, tmp_path):
    request_times = {5: "14:00", 4: "14:00", 3: "10:00", 1: "14:00"}
    data_dir = write_tables(
        tmp_path,
        market_sessions=[session(days_ago(age)) for age in range(7)],
        run_requests=[
            make_run_request(1, new_york_time(days_ago(age), clock))
            for age, clock in request_times.items()
        ],
        run_records=[
            make_run_record(1, days_ago(5), any_failure=True),
            make_run_record(1, days_ago(4)),
        ],
    )
    assert_rows(
        launches.missed_sessions(spark, data_dir),
        (1, days_ago(5), "failed", 1),
        (1, days_ago(3), "outside_window", 1),
        (1, days_ago(2), "not_launched", 2),
        (1, days_ago(1), "no_record", 3),
    )


def test_decision_table_formatting_and_auction_participation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(1), make_account(2)],
        universe=make_universe_rows(1, "A", "B") + make_universe_rows(2, "A"),
        weights=[weight(1, "A", 0.4)],
        assets=[make_asset("A")],
        raw_bars=[
            make_bar("A", days_ago(2), 101.0, volume=900),
            make_bar("A", days_ago(1), 100, volume=400),
        ],
        broker_positions=[make_position(2, "A", 600)],
    )
    assert_rows(
        rebalance.decision_table(spark, data_dir),
        (1, "A", "40.00%", "LONG", "open", "0 → 190", "buy 190"),
        (1, "B", "0.00%", "—", "no_allocation", "—", "—"),
        (2, "A", "100.00%", "LONG", "scale", "600 → 475", "sell 125"),
    )
    assert_rows(
        rebalance.auction_participation(spark, data_dir),
        ("A", 2, 190, 125, 65, 650, 10),
    )


def trade(
    side: str, shares: int, price: str | None, age: int, clock: str = "15:59"
) -> dict:
    fill_fields = {"filled_qty": str(shares), "filled_avg_price": price}
    return make_order(
        1, "A", side=side, filled_at=new_york_time(days_ago(age), clock), **fill_fields
    )


def test_mark_to_market_uses_latest_close_regardless_of_age(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        market_sessions=[session(days_ago(age)) for age in range(6)],
        raw_bars=[
            make_bar("A", days_ago(age), close)
            for age, close in {900: 1, 800: 9, 3: 12}.items()
        ],
        broker_orders=[trade("buy", 10, "10", 4), trade("sell", 10, "13", 2)],
    )
    assert_rows(
        fills.mark_to_market_pnl(spark, data_dir),
        (1, "A", days_ago(4), 10, 9, -10),
        (1, "A", days_ago(3), 10, 12, 20),
        (1, "A", days_ago(2), 0, 12, 30),
    )


def test_cash_changes_are_reconciled_with_fills_between_snapshots(spark, tmp_path):
    cash_balances = [
        (5, 1_000.0),
        (4, 900.0),
        (4, 905.0),
        (3, None),
        (2, 1_035.01),
        (1, 1_000.0),
    ]
    data_dir = write_tables(
        tmp_path,
        snapshots=[
            make_snapshot(1, days_ago(age), None, seq=seq, account={"cash": amount})
            for seq, (age, amount) in enumerate(cash_balances)
        ],
        broker_orders=[
            trade("buy", 7, "1", 5, "14:00"),
            trade("buy", 10, "10", 4, "14:00"),
            trade("sell", 10, "13", 4),
            trade("buy", 1, None, 2),
            trade("buy", 7, "1", 1),
        ],
    )
    assert_rows(
        fills.cash_reconciliation(spark, data_dir).drop("account_id", "taken_at"),
        (1, -100, 1, 0, -100, 0, 0, "match"),
        (2, 5, 0, 0, 0, 5, 5, "mismatch"),
        (4, 130.01, 1, 0, 130, 0.01, 5.01, "match"),
        (5, -35.01, 1, 1, 0, -35.01, -30, "unpriced"),
    )


def test_drawdowns_and_monthly_ranks(spark, tmp_path):
    equity_by_age = {
        70: 45_000.0,
        65: 60_000.0,
        40: 54_000.0,
        35: 48_000.0,
        5: 54_000.0,
    }
    snapshots = [
        make_snapshot(1, days_ago(age), equity) for age, equity in equity_by_age.items()
    ]
    snapshots.append(make_snapshot(2, days_ago(5), 60_000.0))
    data_dir = write_tables(
        tmp_path, snapshots=snapshots, accounts=[make_account(2, 57_000.0)]
    )

    assert_rows(
        performance.drawdown_episodes(spark, data_dir),
        (1, days_ago(70), days_ago(70), days_ago(65), 1, 50_000, -10),
        (1, days_ago(40), days_ago(35), None, 3, 60_000, -20),
    )
    assert_rows(
        performance.monthly_account_returns(spark, data_dir),
        (1, date(2026, 1, 1), 2, 50_000, 60_000, 20, 1),
        (1, date(2026, 2, 1), 2, 60_000, 48_000, -20, 1),
        (1, date(2026, 3, 1), 1, 48_000, 54_000, 12.5, 2),
        (2, date(2026, 3, 1), 1, 50_000, 60_000, 20, 1),
    )
    drawdown_df = performance.drawdown_series(spark, data_dir)
    assert_rows(
        drawdown_df.filter(drawdown_df.is_current), (2, AS_OF, 57_000, True, 60_000, -5)
    )


def test_position_changes_skip_snapshots_with_null_positions(spark, tmp_path):
    position_history = [[], [("long", 5)], None, [("long", 7)], [("short", 2)], []]
    snapshots = [
        make_snapshot(
            1,
            days_ago(9 - seq),
            1.0,
            seq=seq,
            positions=positions
            and [{"symbol": "A", "side": side, "qty": qty} for side, qty in positions],
        )
        for seq, positions in enumerate(position_history)
    ]
    changes_df = exposure.snapshot_position_changes(
        spark, write_tables(tmp_path, snapshots=snapshots)
    )
    assert_rows(
        changes_df.select("seq", "old_qty", "new_qty", "change"),
        (1, 0, 5, "opened"),
        (3, 5, 7, "resized"),
        (4, 7, -2, "flipped"),
        (5, -2, 0, "closed"),
    )


def test_tail_risk_uses_worst_two_of_21_days(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_bars=make_daily_bars("A", [100.0] * 18 + [50.0, 100.0, 80.0, 100.0])
        + make_daily_bars("B", [1]),
        broker_positions=[
            make_position(1, "A", 10),
            make_position(1, "B", 10),
            make_position(2, "A", -10),
            make_position(3, "B", 1),
            make_position(4, "A", 0),
        ],
    )
    assert_rows(
        exposure.holdings_risk(spark, data_dir),
        (1, 2, 1, 21, 200, 350, 500),
        (2, 1, 0, 21, 250, 625, 1_000),
        (3, 1, 1, 0, None, None, None),
    )


def test_curves_resume_after_missing_price_and_are_partitioned_by_price_column(
    spark, tmp_path, output_dir
):
    highs = closes_from_log_returns(LOG_RETURNS)
    highs[3] = 0.0
    raw_bars = [
        make_bar("A", days_ago(7 - n), 1.0, high=high) for n, high in enumerate(highs)
    ]
    data_dir = write_tables(tmp_path, raw_bars=raw_bars)
    signals.backtest_curves(
        spark, data_dir, output_dir, price_columns=["close", "high"]
    )

    curves_df = signals.backtest_curves(
        spark, data_dir, output_dir, price_columns=["high"]
    )

    assert_rows(
        curves_df.drop("symbol", "price_column"),
        (days_ago(7), 1, None, None, False),
        (days_ago(6), 1, 0.02, 0.02, False),
        (days_ago(5), -1, 0.03, 0.02, False),
        (days_ago(4), 1, None, None, False),
        (days_ago(3), 1, None, None, False),
        (days_ago(2), 1, 0.02, 0.01, True),
        (days_ago(1), 1, 0.06, 0.05, False),
    )
    assert spark.read.parquet(f"{output_dir}/backtest_curves").count() == 14


def test_curve_task_count_scales_with_row_count(
    spark, tmp_path, output_dir, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    raw_bars = [
        row for n in range(20 * n_cores) for row in make_daily_bars(f"S{n}", [1.0, 2.0])
    ]
    data_dir = write_tables(tmp_path, raw_bars=raw_bars)
    monkeypatch.setattr(signals, "CURVE_ROWS_PER_TASK", 10_000)

    curves_df = signals.backtest_curves(
        spark, data_dir, output_dir, price_columns=["close"]
    )

    assert curves_df.count() == len(raw_bars)
    assert len(list(Path(output_dir).rglob("*.parquet"))) > 2 * n_cores
