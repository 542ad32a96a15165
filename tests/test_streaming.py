"""Test streaming jobs with out-of-order edge-case rows, multiple batches and crash recovery."""

import random
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbtide.operators import performance
from ebbtide.settings import AS_OF, RUN_TIME
from ebbtide.sources.bars import clean_bars
from ebbtide.sources.broker_sql import ORDER_HISTORY_SQL
from ebbtide.sources.logs import write_run_log
from ebbtide.sources.order_store import FINAL_STATUSES
from ebbtide.streaming import accounts, prices, tables, trading
from tests.helpers import (
    make_account,
    assert_same_rows,
    make_asset,
    make_bar,
    make_daily_bars,
    days_ago,
    make_run_request,
    make_universe_rows,
    new_york_time,
    make_order,
    collect_sorted_rows,
    make_run_record,
    run_sql,
    id_counter,
    session,
    make_snapshot,
    write_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def frequent_full_copies(monkeypatch):
    """Make the third batch a full copy, so that a few batches cover both kinds of upsert."""
    monkeypatch.setattr(tables, "BATCHES_PER_FULL_COPY", 2)


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes one source file per row list and returns the directory."""

    def write_source_files(table: str, *batches: list[dict]) -> str:
        for rows in batches:
            write_rows(
                tmp_path / "feeds" / table / f"{next(id_counter)}.parquet", table, rows
            )
        return str(tmp_path / "feeds" / table)

    return write_source_files


def split_into_shuffled_batches(data_dir: str, table: str) -> list[list[dict]]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def simulate_crash_before_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch wrote its output."""
    commits = Path(output_dir).glob("checkpoints/*/commits/[0-9]*")
    latest_commit = max(commits, key=lambda path: int(path.name))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def unreadable(table_dir: str, but: str) -> Iterator[None]:
    """Temporarily corrupt a table's files, except in partitions whose value starts with ``but``."""
    files = [
        path
        for path in Path(table_dir).rglob("*.parquet")
        if f"={but}" not in str(path)
    ]
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"made-up damage")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_signals_update_only_when_latest_two_closes_change(spark, deliver, output_dir):
    initial_bars = make_daily_bars("A", [10.0, 11.0], days_ago(2)) + make_daily_bars(
        "B", [5.0]
    )
    irrelevant_bars = [
        make_bar("A", days_ago(9), 1.0),
        make_bar("A", AS_OF, 1.0),
        make_bar("A", days_ago(2), None),
    ]
    source_dir = deliver("raw_bars", initial_bars)
    signals = prices.stream_signals(spark, source_dir, output_dir)
    assert collect_sorted_rows(signals, "symbol", "signal") == [("A", -1)]
    prices.stream_signals(spark, deliver("raw_bars", irrelevant_bars), output_dir)

    deliver(
        "raw_bars", [make_bar("A", days_ago(2), 9.0), make_bar("B", days_ago(400), 4.0)]
    )
    prices.stream_signals(spark, source_dir, output_dir)
    simulate_crash_before_commit(output_dir)
    signals = prices.stream_signals(spark, source_dir, output_dir)

    assert collect_sorted_rows(signals, "symbol", "prev_close", "signal") == [
        ("A", 9.0, 1),
        ("B", 5.0, -1),
    ]
    output_df = spark.read.parquet(f"{output_dir}/signals")
    assert collect_sorted_rows(output_df, "batch_id", "symbol") == [
        (0, "A"),
        (2, "A"),
        (2, "B"),
    ]


def test_streaming_bar_returns_match_batch_result(
    spark, awkward_dir, deliver, output_dir
):
    *early_batches, late_batch = split_into_shuffled_batches(awkward_dir, "raw_bars")
    prices.stream_bar_returns(
        spark, deliver("raw_bars", *early_batches), output_dir, files_per_batch=1
    )
    simulate_crash_before_commit(output_dir)
    prices.stream_bar_returns(spark, deliver("raw_bars", late_batch), output_dir)
    returns_df = prices.stream_bar_returns(
        spark, deliver("raw_bars", early_batches[0]), output_dir
    )

    symbol_window = Window.partitionBy("symbol").orderBy("et_date")
    log_return = F.log(F.col("close") / F.lag("close").over(symbol_window))
    expected = clean_bars(spark.read.parquet(f"{awkward_dir}/raw_bars.parquet")).select(
        "symbol",
        "et_date",
        "close",
        F.lag("et_date").over(symbol_window).alias("prev_date"),
        log_return.alias("log_return"),
        F.when(log_return > 0, -1).otherwise(1).alias("next_signal"),
    )
    assert_same_rows(returns_df, expected.toArrow().to_pylist())
    duplicate_batch_df = spark.read.schema(prices.BAR_RETURNS_SCHEMA).parquet(
        f"{output_dir}/bar_returns/batch_id=3"
    )
    assert duplicate_batch_df.isEmpty()


def test_streaming_daily_equity_matches_batch_result(
    spark, awkward_dir, deliver, output_dir
):
    *early_batches, late_batch = split_into_shuffled_batches(awkward_dir, "snapshots")
    accounts.stream_daily_equity(
        spark, deliver("snapshots", *early_batches), output_dir, files_per_batch=1
    )
    simulate_crash_before_commit(output_dir)

    equity_df = accounts.stream_daily_equity(
        spark, deliver("snapshots", late_batch), output_dir
    )

    assert collect_sorted_rows(equity_df) == collect_sorted_rows(
        performance.daily_equity(spark, awkward_dir)
    )


def test_late_snapshot_updates_peak_but_not_current_equity(spark, deliver, output_dir):
    source_dir = deliver(
        "snapshots", [make_snapshot(1, AS_OF, 45_000.0), make_snapshot(2, AS_OF, None)]
    )
    accounts.stream_drawdown_monitor(spark, source_dir, output_dir)
    simulate_crash_before_commit(output_dir)
    deliver("snapshots", [make_snapshot(1, days_ago(90), 60_000.0, "pre")])

    drawdowns = accounts.stream_drawdown_monitor(spark, source_dir, output_dir)

    assert collect_sorted_rows(drawdowns.drop("last_taken_at")) == [
        (1, 2, 45_000.0, 60_000.0, -25.0)
    ]


def test_positions_use_only_latest_state_per_order(
    spark, awkward_dir, deliver, output_dir
):
    *early_batches, late_batch = split_into_shuffled_batches(
        awkward_dir, "broker_orders"
    )
    source_dir = deliver("broker_orders", *early_batches)
    accounts.stream_positions(spark, source_dir, output_dir, files_per_batch=1)
    simulate_crash_before_commit(output_dir)

    deliver("broker_orders", late_batch, early_batches[0])
    positions = accounts.stream_positions(spark, source_dir, output_dir)

    expected = defaultdict(lambda: np.zeros(4, int))
    for order in run_sql(ORDER_HISTORY_SQL, awkward_dir).to_pylist():
        if sign := {"buy": 1, "sell": -1}.get(order["side"]):
            is_open = order["status"] not in FINAL_STATUSES
            filled_qty = order["filled_qty"]
            unfilled_qty = (
                order["qty"] - filled_qty if is_open and order["qty"] is not None else 0
            )
            totals = [1, sign * filled_qty, is_open, sign * unfilled_qty]
            expected[order["account_id"], order["symbol"]] += totals
    assert collect_sorted_rows(positions) == sorted(
        (*key, *totals) for key, totals in expected.items()
    )


def test_orders_are_deduplicated_by_account_and_client_order_id(
    spark, deliver, output_dir
):
    first_order = make_order(1, "A", id="first", client_order_id="key")
    orders_without_key = [make_order(1, "A", client_order_id=key) for key in ("", None)]
    source_dir = deliver(
        "broker_orders", [first_order, first_order, *orders_without_key]
    )
    trading.stream_order_dedup(spark, source_dir, output_dir)
    simulate_crash_before_commit(output_dir)
    retry = make_order(
        1,
        "A",
        id="retry",
        client_order_id="key",
        created_at=new_york_time(days_ago(-900)),
    )
    other_account = make_order(2, "A", id="x", client_order_id="key")
    other_case = make_order(1, "A", id="y", client_order_id="KEY")
    deliver("broker_orders", [retry, other_account, other_case])

    deduplicated_df = trading.stream_order_dedup(spark, source_dir, output_dir)

    assert collect_sorted_rows(deduplicated_df, "id") == [("first",), ("x",), ("y",)]


def test_run_requests_join_orders_regardless_of_arrival_order(
    spark, deliver, output_dir
):
    def make_rebalance_order(order_id: str, time_of_day: str, day=AS_OF) -> dict:
        key = f"rebal-{day}-A-open"
        return make_order(
            1,
            "A",
            id=order_id,
            created_at=new_york_time(AS_OF, time_of_day),
            client_order_id=key,
        )

    early_request, late_request = (
        make_run_request(1, new_york_time(AS_OF, time_of_day), None)
        for time_of_day in ("14:01", "14:06")
    )
    dry_run_request = make_run_request(1, new_york_time(AS_OF, "14:05"), dry_run=True)
    requests_dir = deliver("run_requests", [early_request, dry_run_request])
    previous_day_order = make_rebalance_order("old", "14:02", days_ago(1))
    orders_dir = deliver(
        "broker_orders", [make_rebalance_order("both", "14:06"), previous_day_order]
    )
    trading.stream_launch_orders(spark, requests_dir, orders_dir, output_dir)
    simulate_crash_before_commit(output_dir)
    deliver("run_requests", [late_request, early_request])
    deliver(
        "broker_orders",
        [
            make_rebalance_order("both", "14:05:59"),
            make_rebalance_order("over", "14:11:00.000001"),
        ],
    )

    matches = trading.stream_launch_orders(spark, requests_dir, orders_dir, output_dir)

    assert collect_sorted_rows(matches, "request_id", "id") == [
        (early_request["request_id"], "both"),
        (late_request["request_id"], "both"),
    ]


def test_rebalance_plans_once_per_day_and_retries_failed_runs(
    spark, tmp_path, deliver, output_dir
):
    inputs = {
        "accounts": [make_account(n) for n in range(1, 7)],
        "universe": [row for n in (1, 3, 4, 6) for row in make_universe_rows(n, "A")]
        + make_universe_rows(2, "A", "B"),
        "assets": [make_asset("A"), make_asset("B")],
        "raw_bars": make_daily_bars("A", [101.0, 100.0]),
        "market_sessions": [session(AS_OF)],
        "run_records": [make_run_record(3, AS_OF)],
    }
    completed_runs_dir = write_tables(
        tmp_path / "marked", run_records=[make_run_record(6, AS_OF)]
    )
    write_run_log(spark, completed_runs_dir, output_dir)
    ignored_requests = [
        make_run_request(4, RUN_TIME, dry_run=True),
        make_run_request(4, new_york_time(AS_OF, "10:00")),
    ]
    source_dir = deliver(
        "run_requests",
        [make_run_request(n, RUN_TIME) for n in (1, 1, 2, 3, 5, 6)] + ignored_requests,
    )
    data_dir = write_tables(tmp_path / "a", **inputs)
    plans = trading.stream_rebalance(spark, source_dir, data_dir, output_dir)

    assert collect_sorted_rows(plans, "account_id", "symbol", "delta") == [
        (1, "A", 475)
    ]
    failed_runs = spark.read.parquet(f"{output_dir}/failed_runs")
    assert collect_sorted_rows(failed_runs, "account_id", "error") == [
        (2, "too_few_bars"),
        (5, "bad_settings"),
    ]

    inputs["raw_bars"] += make_daily_bars("B", [51.0, 50.0])
    data_dir = write_tables(tmp_path / "b", **inputs)
    deliver(
        "run_requests", [make_run_request(1, RUN_TIME), make_run_request(2, RUN_TIME)]
    )
    trading.stream_rebalance(spark, source_dir, data_dir, output_dir)
    simulate_crash_before_commit(output_dir)
    plans = trading.stream_rebalance(spark, source_dir, data_dir, output_dir)

    assert collect_sorted_rows(plans, "account_id", "symbol") == [
        (1, "A"),
        (2, "A"),
        (2, "B"),
    ]


def test_incomplete_bars_are_included_next_day_without_new_input(
    spark, deliver, output_dir
):
    source_dir = deliver("raw_bars", make_daily_bars("A", [10.0, 11.0, 9.0], AS_OF))
    assert collect_sorted_rows(
        prices.stream_signals(spark, source_dir, output_dir), "signal"
    ) == [(-1,)]

    resumed_df = prices.stream_signals(spark, source_dir, output_dir, days_ago(-1))

    fresh_df = prices.stream_signals(
        spark, source_dir, f"{output_dir}-fresh", days_ago(-1)
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        fresh_df
    ) and collect_sorted_rows(fresh_df, "signal") == [(1,)]
    with pytest.raises(ValueError, match="already"):
        prices.stream_signals(spark, source_dir, output_dir, AS_OF)


def test_bar_returns_read_only_adjacent_month_partitions(spark, deliver, output_dir):
    history = [make_bar("A", days_ago(age), 8.0) for age in range(1, 900, 20)]
    halted_bars = [make_bar("B", days_ago(800), 2.0), make_bar("B", days_ago(200), 4.0)]
    prices.stream_bar_returns(
        spark, deliver("raw_bars", history + halted_bars), output_dir
    )

    with unreadable(f"{output_dir}/bar_returns", but="2026"):
        prices.stream_bar_returns(
            spark, deliver("raw_bars", [make_bar("A", AS_OF, 16.0)]), output_dir
        )
    source_dir = deliver("raw_bars", [make_bar("B", days_ago(500), 8.0)])
    returns_df = prices.stream_bar_returns(spark, source_dir, output_dir)

    assert collect_sorted_rows(
        returns_df, "symbol", "et_date", "prev_date", "next_signal"
    )[-4:] == [
        ("A", AS_OF, days_ago(1), -1),
        ("B", days_ago(800), None, 1),
        ("B", days_ago(500), days_ago(800), -1),
        ("B", days_ago(200), days_ago(500), 1),
    ]


def test_order_updates_read_only_month_partitions_of_last_fetch(
    spark, deliver, output_dir
):
    def make_order_update(order_id: str, age: int, filled_qty: int) -> dict:
        fetched_at = new_york_time(days_ago(age))
        return make_order(
            1, "A", id=order_id, fetched_at=fetched_at, filled_qty=str(filled_qty)
        )

    history = [make_order_update("resting", age, 1) for age in (400, 300, 200, 40)] + [
        make_order_update("old", 400, 10)
    ]
    accounts.stream_positions(spark, deliver("broker_orders", history), output_dir)

    source_dir = deliver(
        "broker_orders",
        [make_order_update("resting", 0, 2), make_order_update("new", 0, 100)],
    )
    with unreadable(f"{output_dir}/order_shares", but="2026"):
        positions = accounts.stream_positions(spark, source_dir, output_dir)
    assert collect_sorted_rows(positions, "n_orders", "position_qty") == [(3, 112)]

    deliver(
        "broker_orders",
        [make_order_update("old", 100, 20), make_order_update("old", 0, 30)],
    )
    positions = accounts.stream_positions(spark, source_dir, output_dir)
    assert collect_sorted_rows(positions, "n_orders", "position_qty") == [(3, 132)]


def test_rebalance_reads_only_marker_partitions_for_request_date(
    spark, tmp_path, deliver, output_dir
):
    data_dir = write_tables(
        tmp_path / "tables",
        accounts=[make_account(1)],
        universe=make_universe_rows(1, "A"),
        assets=[make_asset("A")],
        raw_bars=make_daily_bars("A", [99.0, 101.0, 100.0]),
        market_sessions=[session(days_ago(1)), session(AS_OF)],
    )
    source_dir = deliver(
        "run_requests", [make_run_request(1, new_york_time(days_ago(1), "15:00"))]
    )
    trading.stream_rebalance(spark, source_dir, data_dir, output_dir)

    deliver("run_requests", [make_run_request(1, RUN_TIME)])
    with unreadable(f"{output_dir}/plan_markers", but=str(AS_OF)):
        plans = trading.stream_rebalance(spark, source_dir, data_dir, output_dir)

    assert collect_sorted_rows(plans, "et_date", "signal") == [
        (days_ago(1), -1),
        (AS_OF, 1),
    ]


def test_batch_lists_only_directories_since_last_index(spark, output_dir, monkeypatch):
    old_month = days_ago(400).replace(day=1)
    new_month = AS_OF.replace(day=1)
    for batch_id in range(5):
        row = ("key", batch_id, new_month if batch_id else old_month)
        updates_df = spark.createDataFrame(
            [row], "key string, value bigint, month date"
        )
        tables.upsert_monthly(updates_df, batch_id, output_dir, ["key"])
    patterns, find_paths = [], tables.find_paths
    monkeypatch.setattr(
        tables,
        "find_paths",
        lambda *args: patterns.append(args[1]) or find_paths(*args),
    )

    versions = tables.read_monthly_versions(
        spark, output_dir, "key string, value bigint", None, 5
    )

    assert collect_sorted_rows(
        tables.get_latest_rows(versions, ["key", "month"]), "value"
    ) == [(0,), (4,)]
    assert all("/batch_id=4/" in pattern for pattern in patterns)
