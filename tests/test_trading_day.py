from datetime import timedelta
from pathlib import Path

import pytest

from ebbtide.plans import trading_day
from ebbtide.settings import AS_OF, RUN_TIME
from ebbtide.sources.logs import append_snapshot_log
from ebbtide.sources.storage import append_once
from tests.helpers import (
    make_account,
    make_asset,
    make_daily_bars,
    days_ago,
    make_universe_rows,
    new_york_time,
    make_order,
    collect_sorted_rows,
    make_run_record,
    session,
    make_snapshot,
    write_tables,
)


@pytest.fixture
def tables() -> dict[str, list[dict]]:
    """Return input tables for four accounts.

    Account 1 can trade, 2 has a symbol without bars, 3 has already run and 4 has an empty universe.
    """
    return {
        "accounts": [make_account(n) for n in (1, 2, 3, 4)],
        "universe": make_universe_rows(1, "A")
        + make_universe_rows(2, "A", "B")
        + make_universe_rows(3, "A"),
        "assets": [make_asset("A"), make_asset("B")],
        "raw_bars": make_daily_bars("A", [101.0, 100.0]),
        "market_sessions": [session(AS_OF)],
        "broker_orders": [make_order(2, "A", id="leftover", status="new")],
        "run_records": [
            make_run_record(3, AS_OF),
            make_run_record(1, AS_OF, dry_run=True),
        ],
        "snapshots": [make_snapshot(1, days_ago(1), 49_000.0)],
    }


def read_queued_orders(spark, output_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.json(f"{output_dir}/orders_to_submit"), "account_id", "symbol", "qty"
    )


def stop_before_markers(rows, log_dir, *args):
    if log_dir.endswith("run_markers"):
        raise InterruptedError
    append_once(rows, log_dir, *args)


def test_rerun_skips_completed_and_retries_failed_accounts(
    spark, tmp_path, output_dir, tables
):
    first_run_df = trading_day.rebalance_run(
        spark, write_tables(tmp_path / "first", **tables), output_dir
    )

    assert collect_sorted_rows(
        first_run_df, "account_id", "outcome", "n_stale", "n_submit"
    ) == [
        (1, "completed", 0, 1),
        (2, "failed", 1, 1),
        (3, "already_ran", 0, 0),
        (4, "bad_settings", 0, 0),
    ]
    run_log_df = spark.read.json(f"{output_dir}/run_log")
    assert collect_sorted_rows(
        run_log_df, "account_id", "any_failure", "decisions.transition"
    ) == [
        (1, False, ["open"]),
        (2, True, ["open", "error"]),
    ]

    tables["raw_bars"] += make_daily_bars("B", [51.0, 50.0])
    data_dir = write_tables(tmp_path / "second", **tables)
    retry_time = RUN_TIME + timedelta(minutes=15)
    second_run_df = trading_day.rebalance_run(spark, data_dir, output_dir, retry_time)

    assert collect_sorted_rows(
        second_run_df, "account_id", "outcome", "n_submit", "n_duplicate"
    )[:2] == [
        (1, "already_ran", 0, 0),
        (2, "completed", 1, 1),
    ]
    assert read_queued_orders(spark, output_dir) == [
        (1, "A", 475),
        (2, "A", 237),
        (2, "B", 475),
    ]
    assert collect_sorted_rows(
        spark.read.json(f"{output_dir}/orders_to_cancel"), "id"
    ) == [("leftover",)]
    assert collect_sorted_rows(
        spark.read.json(f"{output_dir}/run_markers"), "account_id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("clock", "dry_run", "outcomes"),
    [
        ("10:00", False, ["too_early", "too_early", "already_ran"]),
        ("15:55", False, ["missed", "missed", "already_ran"]),
        ("10:00", True, ["completed", "failed", "completed"]),
        ("17:00", True, ["market_closed"] * 3),
    ],
)
def test_dry_runs_and_runs_outside_trading_window_queue_no_orders(
    spark, tmp_path, output_dir, tables, clock, dry_run, outcomes
):
    data_dir = write_tables(tmp_path, **tables)
    run_time = new_york_time(AS_OF, clock)

    result_df = trading_day.rebalance_run(
        spark, data_dir, output_dir, run_time, dry_run=dry_run
    )

    assert [row[1] for row in collect_sorted_rows(result_df)] == [
        *outcomes,
        "bad_settings",
    ]
    for log_name in ("orders_to_submit", "orders_to_cancel", "run_markers"):
        assert not list(Path(output_dir, log_name).rglob("*.json"))


def test_rejects_timezone_naive_run_time(spark, sample_dir, output_dir):
    with pytest.raises(ValueError, match="time zone"):
        trading_day.daily_workflow(
            spark, sample_dir, output_dir, RUN_TIME.replace(tzinfo=None)
        )


def test_trading_day_restart_is_idempotent(
    spark, tmp_path, output_dir, tables, monkeypatch
):
    data_dir = write_tables(tmp_path, **tables)
    append_snapshot_log(spark, data_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(trading_day, "append_once", stop_before_markers)
        trading_day.run_trading_day(spark, data_dir, output_dir)

    resumed_steps = trading_day.run_trading_day(
        spark, data_dir, output_dir, stop_after="post_snapshot"
    )
    summary_df = trading_day.daily_workflow(spark, data_dir, output_dir)

    assert resumed_steps == ["rebalance", "post_snapshot"]
    assert collect_sorted_rows(summary_df) == [
        (1, "completed", 3, 1, 2, 0),
        (2, "failed", 2, 1, 1, 1),
        (3, "already_ran", 2, 0, 1, 0),
        (4, "bad_settings", 2, 0, 1, 0),
    ]
    assert read_queued_orders(spark, output_dir) == [(1, "A", 475), (2, "A", 237)]
    assert trading_day.run_trading_day(spark, data_dir, output_dir) == []


def test_orders_from_interrupted_run_remain_logged_as_submitted(
    spark, tmp_path, output_dir, tables, monkeypatch
):
    data_dir = write_tables(tmp_path, **tables)

    def stop_after_orders(rows, log_dir, *args):
        append_once(rows, log_dir, *args)
        if log_dir.endswith("orders_to_submit"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(trading_day, "append_once", stop_after_orders)
        trading_day.rebalance_run(spark, data_dir, output_dir)
    trading_day.rebalance_run(spark, data_dir, output_dir)

    run_log_df = spark.read.json(f"{output_dir}/run_log")
    assert collect_sorted_rows(
        run_log_df, "account_id", "attempt", "decisions.order.outcome"
    )[:2] == [
        (1, 1, ["submit"]),
        (1, 2, ["duplicate"]),
    ]
    assert read_queued_orders(spark, output_dir) == [(1, "A", 475), (2, "A", 237)]


def test_submission_audit_reconciles_stored_orders_with_broker_orders(
    spark, tmp_path, output_dir, tables
):
    trading_day.rebalance_run(
        spark, write_tables(tmp_path / "run", **tables), output_dir
    )
    today_order_id = f"rebal-{AS_OF}-A-open"
    past_order_id = "rebal-2026-01-05-A-scale"
    tables["broker_orders"] += [
        make_order(
            1, "A", id="a", client_order_id=today_order_id, qty="475", status="rejected"
        ),
        make_order(
            1, "A", id="b", client_order_id=today_order_id, qty="475", status="new"
        ),
        make_order(
            1,
            "A",
            id="c",
            client_order_id=past_order_id,
            filled_qty="4",
            status="expired",
        ),
    ]
    data_dir = write_tables(tmp_path / "audit", **tables)

    audit_df = trading_day.submission_audit(
        spark, data_dir, output_dir, run_dir=output_dir
    )

    assert collect_sorted_rows(audit_df) == [
        (1, past_order_id, None, None, 1, 0, "c", "expired", 10, 4, "partial", None),
        (1, today_order_id, "submit", 475, 2, 1, "b", "new", 475, 0, "open", True),
        (
            2,
            today_order_id,
            "submit",
            237,
            0,
            0,
            None,
            None,
            None,
            None,
            "not_sent",
            None,
        ),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_orders"), "id"
    ) == [("a",)]
