import math
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ebbtide.settings import AS_OF
from ebbtide.sources import bars, storage
from tests.helpers import (
    make_bar,
    make_daily_bars,
    days_ago,
    make_universe_rows,
    new_york_time,
    collect_sorted_rows,
    write_tables,
)


def list_parquet_files(table_dir: str) -> set[Path]:
    return set(Path(table_dir).glob("month=*/*.parquet"))


def test_ingest_keeps_latest_valid_bar_per_new_york_date(spark, tmp_path, output_dir):
    day = date(2026, 3, 10)
    next_utc_day = datetime(2026, 3, 11, 3, tzinfo=timezone.utc)
    data_dir = write_tables(
        tmp_path,
        raw_bars=[
            make_bar("A", day, 1.0, ts=next_utc_day, open=9.0),
            make_bar("A", day, 2.0, ts=next_utc_day, open=math.nan),
            make_bar("A", day, 3.0),
            *[
                make_bar("A", day, close, ts=next_utc_day)
                for close in (None, math.nan, 0.0)
            ],
        ],
    )

    for _ in range(2):
        stored_df = bars.bar_ingest(spark, data_dir, output_dir)
        assert collect_sorted_rows(stored_df, "et_date", "open", "close") == [
            (day, None, 2.0)
        ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_bars"), "reason"
    ) == [
        ("close_not_finite",),
        ("close_not_positive",),
        ("missing_close",),
    ]


def test_lookback_from_a_leap_day_starts_on_february_28(spark, tmp_path, output_dir):
    days = [date(2019, 2, 27), date(2019, 2, 28), date(2024, 2, 28), date(2024, 2, 29)]
    raw_bars = [
        make_bar(symbol, day, 1.0, ts=new_york_time(day, "23:59"))
        for day in days
        for symbol in "AB"
    ]
    data_dir = write_tables(
        tmp_path, raw_bars=raw_bars, universe=make_universe_rows(1, "A", "A")
    )
    bars.bar_ingest(spark, data_dir, output_dir)

    for table_dir in (None, f"{output_dir}/bars"):
        bars_df = bars.scan_bars(
            spark, data_dir, date(2024, 2, 29), table_dir=table_dir
        )
        assert collect_sorted_rows(bars_df, "symbol", "et_date") == [
            ("A", days[1]),
            ("A", days[2]),
        ]


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, sample_dir, capsys):
    raw_bars_df = spark.read.parquet(f"{sample_dir}/raw_bars.parquet")
    bars.clean_bars(raw_bars_df, days_ago(14), AS_OF).select("symbol", "close").explain(
        "formatted"
    )

    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,ts:timestamp,close:double>" in plan
    )


def test_refresh_upserts_last_two_weeks_and_rewrites_only_affected_partitions(
    spark, tmp_path, output_dir
):
    initial_bars = [make_bar("A", days_ago(age), 10.0) for age in (60, 15, 14, 13)]
    refetched_bars = [make_bar("A", days_ago(age), 11.0) for age in (60, 15, 14, 1, 0)]
    bars.bar_ingest(
        spark, write_tables(tmp_path / "old", raw_bars=initial_bars), output_dir
    )
    data_dir = write_tables(tmp_path / "new", raw_bars=initial_bars + refetched_bars)
    files_before = list_parquet_files(f"{output_dir}/bars")

    merged_df = bars.refresh_bars(spark, data_dir, output_dir)

    assert collect_sorted_rows(
        merged_df, "et_date", "close", "old_close", "change"
    ) == [
        (days_ago(60), 10.0, 10.0, "kept"),
        (days_ago(15), 10.0, 10.0, "kept"),
        (days_ago(14), 11.0, 10.0, "updated"),
        (days_ago(13), 10.0, 10.0, "kept"),
        (days_ago(1), 11.0, None, "inserted"),
    ]
    files_after = list_parquet_files(f"{output_dir}/bars")
    assert {path.parent.name for path in files_before & files_after} == {
        "month=2026-01-01"
    }

    assert set(
        collect_sorted_rows(bars.refresh_bars(spark, data_dir, output_dir), "change")
    ) == {("kept",)}
    assert list_parquet_files(f"{output_dir}/bars") == files_after


def test_merge_recovers_from_interrupted_publish_without_data_loss(
    spark, tmp_path, output_dir, monkeypatch
):
    history = make_daily_bars("A", [10.0] * 25, last_day=days_ago(2))
    bars.bar_ingest(spark, write_tables(tmp_path / "old", raw_bars=history), output_dir)
    data_dir = write_tables(
        tmp_path / "new", raw_bars=[make_bar("A", days_ago(1), 12.0)]
    )

    def truncate_partition_and_fail(spark, table_dir, *_):
        empty_df = spark.read.parquet(table_dir).drop("month").filter(F.lit(False))
        empty_df.write.mode("overwrite").parquet(f"{table_dir}/month=2026-03-01")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "publish_staged_partitions", truncate_partition_and_fail)
        bars.refresh_bars(spark, data_dir, output_dir)

    # Until the merge completes, readers use the staged copy of the truncated partition.
    assert bars.load_bars(spark, output_dir, days_ago(26), days_ago(2)).count() == 24
    recovered_df = bars.refresh_bars(spark, data_dir, output_dir)
    assert collect_sorted_rows(recovered_df, "close") == [(10.0,)] * 25 + [(12.0,)]

    # Staged data from the interrupted merge must not overwrite a later revision.
    revised_dir = write_tables(
        tmp_path / "newer", raw_bars=[make_bar("A", days_ago(1), 13.0)]
    )
    bars.refresh_bars(spark, revised_dir, output_dir)
    latest_df = bars.refresh_bars(spark, write_tables(tmp_path / "nothing"), output_dir)
    assert collect_sorted_rows(latest_df, "close") == [(10.0,)] * 25 + [(13.0,)]


def test_stored_bars_match_cleaned_feed_and_use_partition_pruning(
    spark, awkward_dir, tmp_path
):
    # This directory has no raw feed, so reads must use the stored table.
    stored_dir = str(tmp_path)
    bars.bar_ingest(spark, awkward_dir, stored_dir)

    def collect_bars(
        data_dir: str, *date_range: date | None, **options: bool
    ) -> list[tuple]:
        return collect_sorted_rows(
            bars.load_bars(spark, data_dir, *date_range, **options)
        )

    assert collect_bars(stored_dir) == collect_bars(awkward_dir)
    latest_by_symbol = {
        row[0]: row for row in collect_bars(awkward_dir, None, days_ago(9))
    }
    for data_dir in (stored_dir, awkward_dir):
        assert collect_bars(data_dir, None, days_ago(9), latest_only=True) == list(
            latest_by_symbol.values()
        )

    # Deliberately corrupt the older partitions so the read fails unless they are pruned.
    older_files = [
        path
        for path in list_parquet_files(f"{stored_dir}/bars")
        if "=2026-03" not in str(path)
    ]
    for path in older_files:
        path.write_bytes(b"unreadable")
    assert older_files and collect_bars(
        stored_dir, days_ago(14), AS_OF
    ) == collect_bars(awkward_dir, days_ago(14), AS_OF)
