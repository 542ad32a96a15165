import json
from datetime import date

from ebbtide.operators import launches, rebalance
from ebbtide.settings import AS_OF
from ebbtide.sources.broker import parse_orders
from tests.helpers import (
    make_account,
    make_asset,
    make_bar,
    make_daily_bars,
    days_ago,
    make_run_request,
    make_universe_rows,
    new_york_time,
    make_order,
    make_position,
    collect_sorted_rows,
    session,
    weight,
    write_tables,
)

# Each case pairs the inputs (signal, held quantity, desired size, shorting allowed) with the
# expected (transition, target quantity, order intent, order quantity).
DECISION_CASES = [
    ((1, 0, 10, True), ("open", 10, "buy_to_open", 10)),
    ((-1, 0, 8, True), ("open", -8, "sell_to_open", 8)),
    ((1, 10, 10, True), ("no_op", 10, None, None)),
    ((-1, -10, 10, True), ("no_op", -10, None, None)),
    ((1, 0, 0, True), ("no_op", 0, None, None)),
    ((1, 10, 15, True), ("scale", 15, "buy_to_open", 5)),
    ((1, 15, 10, True), ("scale", 10, "sell_to_close", 5)),
    ((-1, -50, 40, True), ("scale", -40, "buy_to_close", 10)),
    ((-1, -40, 50, True), ("scale", -50, "sell_to_open", 10)),
    ((-1, 10, 0, True), ("scale", 0, "sell_to_close", 10)),
    ((-1, 10, 8, True), ("flip", 0, "sell_to_close", 10)),
    ((1, -10, 12, True), ("flip", 0, "buy_to_close", 10)),
    ((-1, 0, 10, False), ("shortable_skip", 0, None, None)),
    ((-1, 10, 10, False), ("shortable_skip", 0, "sell_to_close", 10)),
    ((-1, -10, 10, False), ("shortable_skip", 0, None, None)),
    ((1, 0, 10, False), ("open", 10, "buy_to_open", 10)),
]


def test_all_position_transitions(spark, tmp_path):
    tables = {"accounts": [], "universe": [], "broker_positions": []}
    for account_id, ((signal, held_qty, desired_size, can_short), _) in enumerate(
        DECISION_CASES
    ):
        symbol = "FELL" if signal == 1 else "ROSE"
        tables["accounts"].append(
            make_account(account_id, 100.0 * desired_size + 50, long_only=not can_short)
        )
        tables["universe"] += make_universe_rows(account_id, symbol)
        tables["broker_positions"] += (
            [make_position(account_id, symbol, held_qty)] if held_qty else []
        )
    raw_bars = make_daily_bars("FELL", [96.0, 95.0]) + make_daily_bars(
        "ROSE", [94.0, 95.0]
    )
    assets = [make_asset("FELL"), make_asset("ROSE")]
    data_dir = write_tables(tmp_path, raw_bars=raw_bars, assets=assets, **tables)

    orders_df = rebalance.intended_orders(spark, data_dir)
    plan_df = rebalance.rebalance_plan(spark, data_dir).join(
        orders_df, "account_id", "left"
    )

    decisions = collect_sorted_rows(
        plan_df, "account_id", "transition", "target_qty", "intent", "qty"
    )
    assert [row[1:] for row in decisions] == [
        expected for _, expected in DECISION_CASES
    ]


def test_run_record_reports_reasons_for_skips_and_unsubmitted_orders(spark, tmp_path):
    symbols = ["BLOCKED", "HALTED", "IDLE", "NEW", "OK", "SENT", "TYPO"]
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(1), make_account(2)],
        universe=make_universe_rows(1, *symbols) + make_universe_rows(2, "SENT"),
        weights=[weight(1, symbol, 0.1) for symbol in symbols if symbol != "IDLE"],
        assets=[
            make_asset(symbol, tradable=symbol != "HALTED") for symbol in symbols[:-1]
        ],
        raw_bars=[
            *make_daily_bars("BLOCKED", [10.0, 11.0]),
            *make_daily_bars("NEW", [10.0, 11.0], last_day=AS_OF),
            *make_daily_bars("OK", [11.0, 10.0]),
            *make_daily_bars("SENT", [11.0, 10.0]),
        ],
        broker_positions=[make_position(1, "BLOCKED", 65, qty_available="64")],
        broker_orders=[
            make_order(1, "SENT", client_order_id="rebal-2026-03-31-SENT-open")
        ],
    )

    runs = collect_sorted_rows(
        rebalance.run_summary(spark, data_dir), "account_id", "any_failure", "record"
    )

    assert [run[:2] for run in runs] == [(1, True), (2, False)]
    first_record, second_record = (json.loads(run[2]) for run in runs)
    assert [
        (
            row["symbol"],
            row["transition"],
            row.get("error"),
            row.get("order", {}).get("outcome"),
        )
        for row in first_record["decisions"]
    ] == [
        ("BLOCKED", "flip", None, "insufficient_qty"),
        ("HALTED", "not_tradable", None, None),
        ("IDLE", "no_allocation", None, None),
        ("NEW", "error", "too_few_bars", None),
        ("OK", "open", None, "submit"),
        ("SENT", "open", None, "duplicate"),
        ("TYPO", "error", "unknown_asset", None),
    ]
    assert (second_record["weights"], second_record["account_equity"]) == (
        {"SENT": 1.0},
        50_000,
    )
    assert second_record["decisions"][0]["order"]["outcome"] == "submit"


def test_signal_uses_two_closed_bars_within_two_week_lookback(spark, tmp_path):
    bar_ages = {"EDGE": [14, 13, 0], "STALE": [15, 1, 0]}
    data_dir = write_tables(
        tmp_path,
        universe=make_universe_rows(1, *bar_ages),
        run_requests=[make_run_request(1, new_york_time(AS_OF, "23:30"))],
        raw_bars=[
            make_bar(symbol, days_ago(age), 100.0 - age)
            for symbol in bar_ages
            for age in bar_ages[symbol]
        ],
    )

    closed_bars_df = rebalance.last_closed_bars(spark, data_dir)

    assert collect_sorted_rows(
        closed_bars_df, "symbol", "as_of", "status", "prev_close", "signal"
    ) == [
        ("EDGE", AS_OF, "ok", 87.0, -1),
        ("STALE", AS_OF, "too_few_bars", None, None),
    ]


def test_order_window_adjusts_for_early_close(spark, tmp_path):
    day = date(2025, 11, 28)
    expected = {
        "09:29:59.999999": "market_closed",
        "09:30": "too_early",
        "10:29:59.999999": "too_early",
        "10:30": "in_window",
        "12:49": "in_window",
        "12:49:00.000001": "missed",
        "13:00": "market_closed",
    }
    data_dir = write_tables(
        tmp_path,
        market_sessions=[session(day, close="13:00")],
        run_requests=[
            make_run_request(1, new_york_time(day, time_of_day))
            for time_of_day in expected
        ],
    )

    statuses = collect_sorted_rows(
        launches.session_windows(spark, data_dir), "request_id", "status"
    )

    assert [status for _, status in statuses] == list(expected.values())


def test_orders_without_current_day_prefix_are_stale(spark, tmp_path):
    client_order_ids = [None, "rebal-2026-03-30-A-open", "rebal-2026-03-31-A-open"]
    data_dir = write_tables(
        tmp_path,
        broker_orders=[
            make_order(1, "A", status="new", client_order_id=order_id)
            for order_id in client_order_ids
        ],
        weights=[weight(1, "A", 1.0)],
        assets=[make_asset("A")],
    )
    orders_df = parse_orders(spark.read.parquet(f"{data_dir}/broker_orders.parquet"))
    holdings_df = spark.read.parquet(f"{data_dir}/weights.parquet")
    assets_df = spark.read.parquet(f"{data_dir}/assets.parquet")

    for prefix, stale_ids in [
        ("rebal-2026-03-31", client_order_ids[:2]),
        (None, client_order_ids),
    ]:
        stale_df = rebalance.find_stale_orders(
            orders_df, holdings_df, assets_df, prefix
        )
        assert collect_sorted_rows(stale_df, "client_order_id") == [
            (order_id,) for order_id in stale_ids
        ]
