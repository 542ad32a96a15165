import json
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ebbtide.operators.performance import summarize_snapshot_log
from ebbtide.settings import AS_OF, RUN_TIME
from ebbtide.sources import logs, storage
from tests.helpers import (
    make_account,
    assert_same_rows,
    days_ago,
    new_york_time,
    collect_sorted_rows,
    make_run_record,
    make_snapshot,
    write_tables,
)


def test_append_deduplicates_nested_entries_across_overlapping_batches(
    spark, awkward_dir, output_dir
):
    snapshots_df = spark.read.parquet(f"{awkward_dir}/snapshots.parquet")
    logs.append_snapshots(snapshots_df.filter(F.col("label") == "pre"), output_dir)
    original_files = {
        path: path.read_bytes() for path in Path(output_dir).glob("*=*/*.json")
    }

    logs.append_snapshots(snapshots_df.union(snapshots_df), output_dir)

    logged_df = (
        spark.read.schema(snapshots_df.schema)
        .json(output_dir)
        .select(snapshots_df.columns)
    )
    assert_same_rows(
        logged_df, pq.read_table(f"{awkward_dir}/snapshots.parquet").to_pylist()
    )
    assert original_files and all(
        path.read_bytes() == data for path, data in original_files.items()
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path, output_dir):
    entry = make_snapshot(1, AS_OF, 50_000.0)
    task_dir = Path(
        f"{output_dir}/snapshot_log/_temporary/0/task_1_0001_m_000000/et_date={AS_OF}"
    )
    task_dir.mkdir(parents=True)
    (task_dir / "part-00000.json").write_text(json.dumps({"seq": entry["seq"]}))

    logged_df = logs.append_snapshot_log(
        spark, write_tables(tmp_path, snapshots=[entry]), output_dir
    )

    assert collect_sorted_rows(logged_df, "seq", "equity") == [(entry["seq"], 50_000.0)]


def test_capture_is_idempotent_and_sequenced_after_existing_entries(
    spark, tmp_path, output_dir
):
    history = [
        make_snapshot(1, days_ago(9), 1.0, seq=10**15),
        make_snapshot(1, AS_OF, 2.0, label="pre", taken_at=RUN_TIME, seq=5),
    ]
    data_dir = write_tables(
        tmp_path, accounts=[make_account(1), make_account(2)], snapshots=history
    )
    logs.append_snapshot_log(spark, data_dir, output_dir)

    for label in ("pre", "pre", "post"):
        captured_df = logs.snapshot_capture(spark, data_dir, output_dir, label=label)
        assert collect_sorted_rows(captured_df, "account_id", "label", "positions") == [
            (1, label, []),
            (2, label, []),
        ]

    entries = collect_sorted_rows(
        logs.list_logged_snapshots(spark, f"{output_dir}/snapshot_log"), "seq", "label"
    )
    assert [label for _, label in entries] == [
        "pre",
        "post",
        "pre",
        "pre",
        "post",
        "post",
    ]
    assert entries[1][0] == 10**15 and len({seq for seq, _ in entries}) == 6


def test_capture_rejects_unknown_label(spark, sample_dir):
    with pytest.raises(ValueError, match="label"):
        logs.snapshot_capture(spark, sample_dir, label="noon")


def test_marker_is_never_overwritten_and_failed_days_can_be_retried(
    spark, tmp_path, output_dir
):
    successful_run = make_run_record(1, AS_OF)
    incomplete_runs = [
        make_run_record(2, AS_OF, any_failure=True),
        make_run_record(2, AS_OF, dry_run=True),
    ]
    first_dir = write_tables(
        tmp_path / "first", run_records=[successful_run, *incomplete_runs]
    )
    assert collect_sorted_rows(
        logs.write_run_log(spark, first_dir, output_dir), "account_id"
    ) == [(1,)]

    earlier_run = make_run_record(
        1, AS_OF, et_run_time=new_york_time(AS_OF, "14:00") - timedelta(minutes=1)
    )
    retry_run = make_run_record(2, AS_OF)
    second_dir = write_tables(tmp_path / "second", run_records=[earlier_run, retry_run])
    markers_df = logs.write_run_log(spark, second_dir, output_dir)
    assert collect_sorted_rows(markers_df, "account_id", "seq") == [
        (1, successful_run["seq"]),
        (2, retry_run["seq"]),
    ]


def test_output_dir_defaults_to_checkpoint_dir(spark):
    assert storage.new_output_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_explicit_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(
            SimpleNamespace(sparkContext=stub_context, conf={})
        )


def test_imported_entry_with_same_seq_as_capture_is_kept_and_sorts_last(
    spark, tmp_path, output_dir
):
    log_dir = f"{output_dir}/snapshot_log"
    history = [
        make_snapshot(1, days_ago(1), 5.0, seq=0),
        make_snapshot(1, AS_OF, 1.0, seq=1),
    ]
    data_dir = write_tables(
        tmp_path / "first", accounts=[make_account(1, 2.0)], snapshots=history
    )
    logs.append_snapshot_log(spark, data_dir, output_dir)
    logs.snapshot_capture(spark, data_dir, output_dir)
    summary_df = summarize_snapshot_log(spark, log_dir)
    assert collect_sorted_rows(summary_df, "n_entries", "equity") == [
        (1, 5.0),
        (2, 2.0),
    ]

    captured_seq = collect_sorted_rows(
        logs.list_logged_snapshots(spark, log_dir), "seq"
    )[-1][0]
    later_snapshots = [make_snapshot(1, AS_OF, 3.0, seq=captured_seq)]
    for _ in range(2):
        logs.append_snapshot_log(
            spark, write_tables(tmp_path / "b", snapshots=later_snapshots), output_dir
        )
    # Deliberately corrupt the unchanged day's file so the summary fails if it parses it again.
    (unchanged_file,) = Path(log_dir).glob(f"et_date={days_ago(1)}/*.json")
    unchanged_file.write_text("unreadable")

    summary_df = summarize_snapshot_log(spark, log_dir)
    assert collect_sorted_rows(summary_df, "n_entries", "equity") == [
        (1, 5.0),
        (3, 3.0),
    ]
