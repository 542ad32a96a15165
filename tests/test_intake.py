"""Daily order processing is incremental: it reads only new feed files and required partitions."""

from datetime import timedelta
from pathlib import Path

import pytest

from ebbtide.plans import intake, trading_day
from ebbtide.settings import AS_OF, RUN_TIME
from ebbtide.sources import broker, order_store, storage
from tests.helpers import (
    make_account,
    make_asset,
    make_daily_bars,
    days_ago,
    make_universe_rows,
    new_york_time,
    make_order,
    collect_sorted_rows,
    session,
    write_rows,
    write_tables,
)

YESTERDAY = RUN_TIME - timedelta(days=1)
RESULT_COLUMNS = ["id", "status", "is_open", "is_recent", "change"]


def make_order_version(
    order_id: str,
    status: str,
    created_days_ago: int,
    fetched_hours_ago: int,
    **overrides,
) -> dict:
    overrides["created_at"] = new_york_time(days_ago(created_days_ago), "10:00")
    overrides["fetched_at"] = RUN_TIME - timedelta(hours=fetched_hours_ago)
    return make_order(1, "A", id=order_id, status=status, **overrides)


FIRST_DAY_RECORDS = [
    make_order_version("ancient", "filled", 200, 4_000),
    make_order_version("resting", "new", 150, 30),
    make_order_version("closing", "accepted", 100, 30),
    make_order_version("misdated", "filled", 70, 30),
    make_order_version("corrected late", "filled", 3, 60, filled_avg_price="1"),
    make_order_version("settled", "filled", 2, 30),
    make_order_version("ageing", "filled", 7, 30),
]
SECOND_DAY_RECORDS = [
    make_order_version("closing", "canceled", 100, 1),
    make_order_version("misdated", "filled", 4, 1),
    # Two late-arriving records: fetched before the first run, but delivered only to the second.
    make_order_version("corrected late", "filled", 3, 40, filled_avg_price="2"),
    make_order_version("settled", "new", 2, 45),
    *[make_order_version("fresh", "new", 0, 1)] * 2,
]
EXPECTED_SECOND_RUN = [
    ("closing", "canceled", False, False, "updated"),
    ("corrected late", "filled", False, True, "updated"),
    ("fresh", "new", True, True, "new"),
    ("misdated", "filled", False, True, "updated"),
    ("resting", "new", True, False, "kept"),
    ("settled", "filled", False, True, "outdated"),
]


def corrupt_files(directory: str | Path, pattern: str) -> None:
    """Overwrite matching files with invalid data so that any read of them fails."""
    paths = list(Path(directory).glob(pattern))
    assert paths
    for path in paths:
        path.write_bytes(b"unreadable")


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write the tables for one account's trading day, with the first batch in the order feed."""
    directory = tmp_path / "data"
    tables = {
        "accounts": [make_account(1)],
        "universe": make_universe_rows(1, "A"),
        "assets": [make_asset("A")],
        "raw_bars": make_daily_bars("A", [101.0, 100.0]),
        "market_sessions": [session(AS_OF)],
    }
    write_tables(directory, **tables)
    (directory / "broker_orders.parquet").unlink()
    write_feed_file(str(directory), "first", FIRST_DAY_RECORDS)
    return str(directory)


def write_feed_file(data_dir: str, name: str, records: list[dict]) -> None:
    write_rows(
        Path(data_dir, "broker_orders.parquet", f"{name}.parquet"),
        "broker_orders",
        records,
    )


def test_incremental_intake_skips_processed_files_and_old_partitions(
    spark, data_dir, output_dir
):
    feed_dir = f"{data_dir}/broker_orders.parquet"
    history_dir = f"{output_dir}/order_history"
    first_rows = collect_sorted_rows(
        intake.daily_order_intake(spark, feed_dir, output_dir, YESTERDAY),
        *RESULT_COLUMNS,
    )
    assert len(first_rows) == 7 and {row[-1] for row in first_rows} == {"new"}
    corrupt_files(feed_dir, "first.parquet")
    corrupt_files(history_dir, "is_open=false/month=2025-09-01/*.parquet")
    write_feed_file(data_dir, "second", SECOND_DAY_RECORDS)

    second_df = intake.daily_order_intake(spark, feed_dir, output_dir)

    assert collect_sorted_rows(second_df, *RESULT_COLUMNS) == EXPECTED_SECOND_RUN
    assert (
        second_df.filter(second_df.id == "corrected late").first().filled_avg_price
        == 2.0
    )
    write_feed_file(
        data_dir, "third", [make_order_version("too late for today", "new", 0, 0)]
    )
    assert (
        collect_sorted_rows(
            intake.daily_order_intake(spark, feed_dir, output_dir), *RESULT_COLUMNS
        )
        == EXPECTED_SECOND_RUN
    )
    rerun_df = intake.daily_order_intake(spark, feed_dir, output_dir, YESTERDAY)
    assert collect_sorted_rows(rerun_df, *RESULT_COLUMNS) == first_rows

    # The order with the corrected creation time has moved out of its original month partition.
    corrupt_files(history_dir, "is_open=false/month=2026-01-01/*.parquet")
    recent_orders_df = broker.recent_orders(spark, data_dir, history_dir=history_dir)
    assert collect_sorted_rows(recent_orders_df, "id") == [
        ("corrected late",),
        ("fresh",),
        ("misdated",),
        ("settled",),
    ]
    corrupt_files(history_dir, "is_open=false/*/*.parquet")
    open_orders_df = broker.open_orders(spark, data_dir, history_dir)
    assert collect_sorted_rows(open_orders_df, "id") == [("fresh",), ("resting",)]


@pytest.mark.parametrize(
    "module, step",
    [
        (order_store, "apply_changes"),
        (storage, "create_marker"),
        (order_store, "note_feed_files"),
    ],
)
def test_retry_after_interrupted_intake_produces_same_rows_and_history(
    spark, data_dir, output_dir, monkeypatch, module, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    feed_dir = f"{data_dir}/broker_orders.parquet"
    intake.daily_order_intake(spark, feed_dir, output_dir, YESTERDAY)
    write_feed_file(data_dir, "second", SECOND_DAY_RECORDS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, raise_interrupted)
        intake.daily_order_intake(spark, feed_dir, output_dir)

    assert (
        collect_sorted_rows(
            intake.daily_order_intake(spark, feed_dir, output_dir), *RESULT_COLUMNS
        )
        == EXPECTED_SECOND_RUN
    )
    stored_df = broker.load_orders(spark, data_dir, f"{output_dir}/order_history")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        broker.load_orders(spark, data_dir)
    )
    assert order_store.find_new_feed_files(
        spark, feed_dir, f"{output_dir}/order_history"
    ).isEmpty()


def test_history_is_readable_without_feed_after_interrupted_partition_write(
    spark, data_dir, output_dir, monkeypatch
):
    broker.merge_order_history(spark, data_dir, output_dir)
    write_feed_file(data_dir, "second", SECOND_DAY_RECORDS)
    history_dir = f"{output_dir}/order_history"
    expected = collect_sorted_rows(broker.load_orders(spark, data_dir))

    def corrupt_partition_and_fail(*_):
        corrupt_files(history_dir, "is_open=false/month=2026-03-01/*.parquet")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_partitions", corrupt_partition_and_fail)
        broker.merge_order_history(spark, data_dir, output_dir)

    assert (
        collect_sorted_rows(broker.load_orders(spark, "no such folder", history_dir))
        == expected
    )


def test_intake_without_new_feed_files(spark, tmp_path, data_dir, output_dir):
    (tmp_path / "empty").mkdir()
    past_run_time = RUN_TIME - timedelta(days=300)
    assert intake.daily_order_intake(
        spark, str(tmp_path / "empty"), output_dir, past_run_time
    ).isEmpty()

    broker.merge_order_history(spark, data_dir, output_dir)
    intake_df = intake.daily_order_intake(
        spark, f"{data_dir}/broker_orders.parquet", output_dir
    )

    unchanged_ids = ["closing", "corrected late", "resting", "settled"]
    assert collect_sorted_rows(intake_df, "id", "change") == [
        (order_id, "kept") for order_id in unchanged_ids
    ]


def test_history_in_data_dir_does_not_shadow_newer_feed_files(spark, data_dir):
    broker.merge_order_history(spark, data_dir, data_dir)
    write_feed_file(data_dir, "second", SECOND_DAY_RECORDS)
    assert collect_sorted_rows(broker.open_orders(spark, data_dir), "id") == [
        ("fresh",),
        ("resting",),
    ]


def test_later_merges_preserve_orders_with_null_status_and_date(
    spark, data_dir, output_dir
):
    for order_id in ("x", "y"):
        write_feed_file(
            data_dir,
            order_id,
            [make_order(1, "A", id=order_id, status=None, created_at=None)],
        )
        history_df = broker.merge_order_history(spark, data_dir, output_dir)
    assert collect_sorted_rows(history_df.filter(history_df.status.isNull()), "id") == [
        ("x",),
        ("y",),
    ]


def test_overwritten_feed_file_is_reprocessed(spark, tmp_path, output_dir):
    for records in (FIRST_DAY_RECORDS, FIRST_DAY_RECORDS + SECOND_DAY_RECORDS):
        data_dir = write_tables(tmp_path / "data", broker_orders=records)
        history_df = broker.merge_order_history(spark, data_dir, output_dir)
    assert len(collect_sorted_rows(history_df)) == 8


def test_daily_workflow_skips_processed_files_and_old_partitions(
    spark, data_dir, output_dir
):
    broker.merge_order_history(spark, data_dir, output_dir)
    corrupt_files(f"{data_dir}/broker_orders.parquet", "first.parquet")
    corrupt_files(
        f"{output_dir}/order_history", "is_open=false/month=2025-09-01/*.parquet"
    )
    # Only an outdated record shows that today's client order ID has already been used.
    outdated_record = make_order_version(
        "settled", "new", 2, 46, client_order_id=f"rebal-{AS_OF}-A-open"
    )
    write_feed_file(data_dir, "second", [*SECOND_DAY_RECORDS, outdated_record])

    summary_df = trading_day.daily_workflow(
        spark, data_dir, output_dir, changes_only=True
    )

    assert collect_sorted_rows(summary_df, "n_submit", "n_exported") == [(0, 4)]
    run_partition = intake.get_run_partition_dir(RUN_TIME)
    changes_df = broker.read_export(
        spark, f"{output_dir}/order_changes/{run_partition}"
    )
    assert collect_sorted_rows(changes_df, "id") == [
        ("closing",),
        ("corrected late",),
        ("fresh",),
        ("misdated",),
    ]
    outcomes_df = spark.read.parquet(f"{output_dir}/run_outcomes")
    assert collect_sorted_rows(outcomes_df, "outcome", "n_stale", "n_duplicate") == [
        ("completed", 2, 1)
    ]
    assert spark.read.parquet(f"{output_dir}/report_orders").count() == 4
