"""Tests for comparison and audit jobs using small inputs with hand-computed results."""

import math
import statistics
from datetime import date

from ebbtide.operators import (
    exposure,
    fills,
    launches,
    portfolio,
    rebalance,
    robustness,
)
from ebbtide.settings import AS_OF
from tests.helpers import (
    make_account,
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
from tests.test_worked_examples import LOG_RETURNS, assert_rows

# Strategy log returns for each entry in LOG_RETURNS, in long-short and long-only mode.
TRADE_RETURNS = [0.02, 0.01, 0.03, 0.02, -0.01, 0.04]
LONG_ONLY_RETURNS = [0.02, 0.0, 0.03, 0.0, -0.01, 0.04]


def sharpe(returns: list[float]) -> float:
    return statistics.mean(returns) / statistics.stdev(returns) * math.sqrt(252)


def test_one_day_fill_delay_eliminates_strategy_return(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_bars=make_daily_bars("A", closes_from_log_returns(LOG_RETURNS))
    )
    on_time_returns = TRADE_RETURNS[2:]
    delayed_returns = [-0.03, -0.02, 0.01, 0.04]
    assert_rows(
        robustness.delayed_fill_backtest(spark, data_dir),
        (
            "A",
            4,
            math.expm1(0.08),
            0.0,
            sharpe(on_time_returns),
            sharpe(delayed_returns),
        ),
    )


def test_compares_long_short_long_only_and_buy_and_hold(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_bars=make_daily_bars("A", closes_from_log_returns(LOG_RETURNS))
    )
    assert_rows(
        robustness.strategy_mode_comparison(spark, data_dir),
        (
            "A",
            "long_short",
            6,
            5 / 6,
            math.expm1(0.11),
            sharpe(TRADE_RETURNS),
            100 * math.expm1(-0.01),
        ),
        (
            "A",
            "long_only",
            6,
            0.5,
            math.expm1(0.08),
            sharpe(LONG_ONLY_RETURNS),
            100 * math.expm1(-0.01),
        ),
        (
            "A",
            "hold",
            6,
            0.5,
            math.expm1(0.05),
            sharpe(LOG_RETURNS),
            100 * math.expm1(-0.03),
        ),
    )


def test_delisted_symbol_retains_weight_in_holdout_portfolio(spark, tmp_path):
    raw_bars = make_daily_bars(
        "reverts", closes_from_log_returns([0.01, -0.01] * 6 + [0.02, -0.03])
    )
    raw_bars += make_daily_bars(
        "trends", closes_from_log_returns([0.01] * 12 + [0.02, 0.01])
    )
    raw_bars += make_daily_bars(
        "delisted", closes_from_log_returns([0.01] * 12), last_day=days_ago(3)
    )
    data_dir = write_tables(tmp_path, raw_bars=raw_bars)

    day1_growth, day2_growth = (
        1 + math.expm1(trade_return) / 2 for trade_return in (-0.02, -0.01)
    )
    assert_rows(
        robustness.gated_portfolio_holdout(spark, data_dir, holdout_start=days_ago(2)),
        (True, days_ago(2), 1, 0.02, 50_000 * math.exp(0.02)),
        (True, days_ago(1), 1, 0.03, 50_000 * math.exp(0.05)),
        (False, days_ago(2), 2, math.log(day1_growth), 50_000 * day1_growth),
        (
            False,
            days_ago(1),
            2,
            math.log(day2_growth),
            50_000 * day1_growth * day2_growth,
        ),
    )


def test_attribution_uses_compounded_portfolio_equity(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(1)],
        universe=make_universe_rows(1, "A", "B", "no bars", "no weight"),
        weights=[
            weight(1, "A", 0.5),
            weight(1, "B", 0.25),
            weight(1, "no bars", 0.125),
        ],
        raw_bars=make_daily_bars("A", [100.0, 110.0, 99.0])
        + make_daily_bars("B", [100.0, 100.0, 120.0]),
    )
    # A returns 10% while long, raising equity to 52,500, and then 1/9 while short.
    assert_rows(
        portfolio.portfolio_attribution(spark, data_dir),
        (1, "A", 0.5, 3, 2_500 + 52_500 * 0.5 / 9),
        (1, "B", 0.25, 3, 52_500 * 0.25 * 0.2),
        (1, "no bars", 0.125, 0, 0.0),
    )


def test_backtest_returns_are_summed_between_snapshots(spark, tmp_path):
    cumulative_log_returns = {6: 0.0, 4: 0.03, 1: 0.10, 0: 0.5}
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(1)],
        universe=make_universe_rows(1, "A"),
        raw_bars=make_daily_bars("A", closes_from_log_returns(LOG_RETURNS)),
        snapshots=[
            make_snapshot(1, days_ago(age), 50_000 * math.exp(x))
            for age, x in cumulative_log_returns.items()
        ],
    )
    # Live log returns are 3% and 7%, versus 4% and 5% in the backtest. Today is excluded.
    tracking_error = statistics.stdev([-0.01, 0.02]) * math.sqrt(252)
    assert_rows(
        portfolio.live_vs_backtest(spark, data_dir),
        (1, 2, math.expm1(0.10), math.expm1(0.09), tracking_error),
    )


def test_slippage_is_weighted_by_notional_and_signed_by_side(spark, tmp_path):
    partial_sell_fields = {
        "side": "sell",
        "qty": "40",
        "filled_qty": "30",
        "status": "expired",
    }
    orders = [
        make_order(1, "A", filled_qty="10", filled_avg_price="101"),
        make_order(1, "A", filled_avg_price="100.5", **partial_sell_fields),
        make_order(1, "A", qty="50", status="expired"),
        make_order(
            1, "A", filled_qty="10", filled_avg_price="500", time_in_force="day"
        ),
    ]
    data_dir = write_tables(
        tmp_path, broker_orders=orders, raw_bars=make_daily_bars("A", [100.0])
    )
    assert_rows(
        fills.execution_quality(spark, data_dir),
        ("A", date(2026, 3, 1), 3, 1, 0.4, 2, (100 * 1_000 - 50 * 3_000) / 4_000),
    )


def test_signal_audit_includes_only_same_day_open_and_flip_orders(spark, tmp_path):
    day = days_ago(1)
    orders = [
        make_order(1, "A-W", id="a", client_order_id=f"rebal-{day}-A-W-open"),
        make_order(
            1, "A-W", id="b", client_order_id=f"rebal-{day}-A-W-flip_close", side="sell"
        ),
        make_order(1, "B", id="c", client_order_id=f"rebal-{day}-B-open"),
        make_order(1, "A-W", client_order_id=f"rebal-{day}-A-W-scale"),
        make_order(1, "A-W", client_order_id=f"rebal-{AS_OF}-A-W-open"),
    ]
    raw_bars = make_daily_bars("A-W", [100.0, 101.0, 50.0])
    assert_rows(
        rebalance.order_signal_audit(
            spark, write_tables(tmp_path, broker_orders=orders, raw_bars=raw_bars)
        ),
        ("a", 1, "A-W", day, 1, -1, "differs"),
        ("b", 1, "A-W", day, -1, -1, "agrees"),
        ("c", 1, "B", day, 1, None, "no_signal"),
    )


def test_positions_are_reconciled_with_fills_and_joined_to_universe(spark, tmp_path):
    trades = [("same", "buy", 7), ("closed", "buy", 5), ("closed", "sell", 5)]
    trades += [("gone", "buy", 2), ("short", "sell", 3)]
    data_dir = write_tables(
        tmp_path,
        universe=make_universe_rows(1, "same", "short", "short", "gone"),
        broker_orders=[
            make_order(1, symbol, side=side, filled_qty=str(qty))
            for symbol, side, qty in trades
        ],
        broker_positions=[
            make_position(1, "same", 7),
            make_position(1, "short", -4, qty_available="-1"),
            make_position(1, "gift", 9),
        ],
    )
    assert_rows(
        fills.position_reconciliation(spark, data_dir),
        (1, "same", 7, 7, 0, "match"),
        (1, "closed", 0, 0, 0, "match"),
        (1, "gone", 2, 0, -2, "not_at_broker"),
        (1, "short", -3, -4, -1, "mismatch"),
        (1, "gift", 0, 9, 9, "no_fills"),
    )
    assert_rows(
        exposure.position_state(spark, data_dir),
        (1, "same", 7, 7),
        (1, "short", -4, 1),
        (1, "gone", 0, 0),
    )


def test_symbol_exposure_counts_each_account_once_per_day(spark, tmp_path):
    def make_position_snapshot(
        account_id: int, market_value: float, label: str = "post"
    ) -> dict:
        position = {
            "symbol": "A",
            "side": "short" if market_value < 0 else "long",
            "market_value": market_value,
        }
        return make_snapshot(
            account_id, AS_OF, 50_000.0, label, positions=[position, None]
        )

    snapshots = [
        make_position_snapshot(1, 9_000.0, "pre"),
        make_position_snapshot(1, 100.0),
        make_position_snapshot(2, 200.0, "pre"),
    ]
    snapshots += [
        make_position_snapshot(3, -500.0),
        make_position_snapshot(4, math.nan),
    ]
    assert_rows(
        exposure.symbol_exposure_history(
            spark, write_tables(tmp_path, snapshots=snapshots)
        ),
        ("A", AS_OF, 2, 1, 300.0, 500.0, 500.0),
    )


def test_only_successful_live_run_marks_session_as_processed(spark, tmp_path):
    first_request = make_run_request(1, new_york_time(AS_OF, "13:30"), dry_run=None)
    requests = [
        first_request,
        first_request,
        *[
            make_run_request(1, new_york_time(AS_OF, clock))
            for clock in ("13:29", "15:49")
        ],
    ]
    requests += [
        make_run_request(2, new_york_time(AS_OF, "14:00")),
        make_run_request(3, new_york_time(AS_OF, "14:00"), True),
    ]
    records = [
        make_run_record(1, AS_OF, any_failure=True),
        make_run_record(1, AS_OF, dry_run=True),
    ]
    data_dir = write_tables(
        tmp_path,
        market_sessions=[session(AS_OF)],
        run_requests=requests,
        run_records=[*records, make_run_record(2, AS_OF)],
    )
    assert_rows(
        launches.unprocessed_runs(spark, data_dir),
        (1, AS_OF, first_request["request_id"], first_request["requested_at"], 2, 1),
    )
