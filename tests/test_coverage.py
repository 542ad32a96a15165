"""Reads from a stored bar table match the feed or raise a clear error, for any ingest history."""

import random
from datetime import date, timedelta
from itertools import groupby
from pathlib import Path

import pytest

from ebbtide.settings import AS_OF, Settings
from ebbtide.sources import bars, coverage
from ebbtide.sources.coverage import BACKFILLED, REFRESHED
from tests.helpers import (
    make_daily_bars,
    days_ago,
    make_universe_rows,
    collect_sorted_rows,
    write_tables,
)

ONE_YEAR = Settings(lookback_years=1)
YEAR_START = ONE_YEAR.lookback_start(AS_OF)


@pytest.fixture
def feed() -> list[dict]:
    """Return 90 daily bars (closes 1-90) for two symbols, ending with today's incomplete bar."""
    closes = [float(n) for n in range(1, 91)]
    return make_daily_bars("A", closes, last_day=AS_OF) + make_daily_bars(
        "B", closes, last_day=AS_OF
    )


def load_bar_rows(
    spark, data_dir: str, table_dir: str | None = None, **options
) -> list[tuple]:
    bars_df = bars.load_bars(
        spark, data_dir, YEAR_START, AS_OF, table_dir=table_dir, **options
    )
    return collect_sorted_rows(bars_df)


def backfill_symbol_ranges(
    spark, data_dir: str, table_dir: str, *ranges: tuple[str, int, int]
) -> None:
    rows = [
        (symbol, days_ago(start), days_ago(end), REFRESHED)
        for symbol, start, end in ranges
    ]
    raw_bars_df = spark.read.parquet(f"{data_dir}/raw_bars.parquet")
    bars.backfill_ranges(
        raw_bars_df, spark.createDataFrame(rows, coverage.RANGES_SCHEMA), table_dir
    )


def test_split_ranges_by_origin_matches_day_by_day_reference(spark):
    rng = random.Random(1)
    days = [date(2024, 2, 1) + timedelta(days=n) for n in range(60)]
    ranges = []
    for symbol in ["A", "B", "C", "unlisted"] * 5 + [None]:
        start = rng.choice(days)
        end = start + timedelta(days=rng.randrange(-1, 9))
        ranges.append((symbol, start, end, rng.choice(coverage.ORIGINS)))
    coverage_df = coverage.merge_ranges(
        spark.createDataFrame(ranges * 2, coverage.RANGES_SCHEMA)
    )
    symbols_df = spark.createDataFrame(
        [("A",), ("A",), ("B",), ("C",), ("D",)], "symbol string"
    )

    expected = []
    for symbol in "ABCD":

        def get_origin(day: date) -> str | None:
            symbol_ranges = [row for row in ranges if row[0] in (symbol, None)]
            origins = {
                origin for _, start, end, origin in symbol_ranges if start <= day <= end
            }
            return next(
                (origin for origin in coverage.ORIGINS if origin in origins), None
            )

        for origin, range_days in groupby(days[5:50], get_origin):
            range_days = list(range_days)
            expected.append((symbol, range_days[0], range_days[-1], origin))
    assert (
        collect_sorted_rows(
            coverage.split_ranges_by_origin(coverage_df, symbols_df, days[5], days[49])
        )
        == expected
    )


def test_refresh_only_table_is_not_treated_as_full_history(spark, tmp_path, feed):
    data_dir = write_tables(tmp_path / "data", raw_bars=feed)
    store_dir = str(tmp_path / "store")
    bars.refresh_bars(spark, data_dir, store_dir)

    assert load_bar_rows(spark, data_dir, f"{store_dir}/bars") == load_bar_rows(
        spark, data_dir
    )
    for options in ({}, {"end": days_ago(20), "latest_only": True}):
        bars_df = bars.load_bars(
            spark, data_dir, table_dir=f"{store_dir}/bars", **options
        )
        assert collect_sorted_rows(bars_df) == collect_sorted_rows(
            bars.load_bars(spark, data_dir, **options)
        )
    assert bars.load_bars(spark, store_dir, days_ago(14), AS_OF).count() == 28
    for start, end in ((YEAR_START, AS_OF), (None, None), (days_ago(14), days_ago(-1))):
        with pytest.raises(bars.MissingBarsError, match="does not cover"):
            bars.load_bars(spark, store_dir, start, end)


def test_gap_between_refreshes_falls_back_to_feed_until_backfilled(
    spark, tmp_path, feed
):
    store_dir = str(tmp_path / "store")
    universe = make_universe_rows(1, "A", "B")
    # The bar for the ingest date was still incomplete when it was ingested.
    earlier_feed = [row for row in feed if row["close"] < 45] + make_daily_bars(
        "A", [0.5], days_ago(45)
    )
    bars.bar_ingest(
        spark, write_tables(tmp_path / "earlier", raw_bars=earlier_feed), store_dir
    )
    data_dir = write_tables(tmp_path / "data", raw_bars=feed, universe=universe)
    bars.refresh_bars(spark, data_dir, store_dir)

    expected = load_bar_rows(spark, data_dir)
    assert load_bar_rows(spark, data_dir, f"{store_dir}/bars") == expected
    with pytest.raises(
        bars.MissingBarsError, match=f"{days_ago(45)} to {days_ago(15)}"
    ):
        load_bar_rows(spark, store_dir)

    ranges_df = bars.bar_backfill(spark, data_dir, store_dir, settings=ONE_YEAR)

    assert collect_sorted_rows(ranges_df)[:3] == [
        ("A", YEAR_START, days_ago(46), REFRESHED, 44, 44.0),
        ("A", days_ago(45), days_ago(15), BACKFILLED, 31, 75.0),
        ("A", days_ago(14), days_ago(1), REFRESHED, 14, 89.0),
    ]
    assert (
        load_bar_rows(spark, store_dir, symbols=spark.createDataFrame(universe))
        == expected
    )


def test_backfill_adds_only_uncovered_bars_and_is_idempotent(spark, tmp_path, feed):
    store_dir = str(tmp_path / "store")
    universe = make_universe_rows(1, "A", "A", "typo")
    first_dir = write_tables(tmp_path / "first", raw_bars=feed)
    backfill_symbol_ranges(
        spark,
        first_dir,
        f"{store_dir}/bars",
        ("A", 30, 21),
        ("A", 20, 11),
        ("A", 25, 15),
    )
    revised_feed = [row | {"close": row["close"] + 0.5} for row in feed]
    data_dir = write_tables(tmp_path / "data", raw_bars=revised_feed, universe=universe)
    rows_before = load_bar_rows(spark, data_dir, f"{store_dir}/bars")

    ranges = collect_sorted_rows(
        bars.bar_backfill(spark, data_dir, store_dir, settings=ONE_YEAR)
    )

    assert ranges == [
        ("A", YEAR_START, days_ago(31), BACKFILLED, 59, 59.5),
        ("A", days_ago(30), days_ago(11), REFRESHED, 20, 79.0),
        ("A", days_ago(10), days_ago(1), BACKFILLED, 10, 89.5),
        ("typo", YEAR_START, days_ago(1), BACKFILLED, 0, None),
    ]
    # Deliberately corrupt the feed so that any further read of it fails.
    Path(f"{data_dir}/raw_bars.parquet").write_bytes(b"unreadable")
    files_before = set(Path(store_dir).rglob("*"))
    assert (
        collect_sorted_rows(
            bars.bar_backfill(spark, data_dir, store_dir, settings=ONE_YEAR)
        )
        == ranges
    )
    assert set(Path(store_dir).rglob("*")) == files_before
    scanned_df = bars.scan_bars(
        spark, data_dir, settings=ONE_YEAR, table_dir=f"{store_dir}/bars"
    )
    assert collect_sorted_rows(scanned_df) == [
        row for row in rows_before if row[0] == "A"
    ]
    with pytest.raises(bars.MissingBarsError, match="B is uncovered"):
        load_bar_rows(
            spark,
            store_dir,
            symbols=spark.createDataFrame(make_universe_rows(1, "A", "B")),
        )


def test_table_is_readable_without_feed_after_whole_market_backfill(
    spark, tmp_path, feed
):
    store_dir = str(tmp_path / "store")
    data_dir = write_tables(
        tmp_path / "data", raw_bars=feed, universe=make_universe_rows(1, "A")
    )
    backfill_symbol_ranges(spark, data_dir, f"{store_dir}/bars", ("A", 30, 21))

    ranges_df = bars.bar_backfill(
        spark, data_dir, store_dir, settings=ONE_YEAR, whole_market=True
    )

    assert [row[3:5] for row in collect_sorted_rows(ranges_df)] == [
        (BACKFILLED, 59),
        (REFRESHED, 10),
        (BACKFILLED, 20),
    ]
    assert load_bar_rows(spark, store_dir) == load_bar_rows(spark, data_dir)


def test_interrupted_backfill_records_no_coverage(spark, tmp_path, feed, monkeypatch):
    store_dir = str(tmp_path / "store")
    data_dir = write_tables(
        tmp_path / "data", raw_bars=feed, universe=make_universe_rows(1, "A")
    )
    original_upsert = bars.upsert_bars

    def fail_after_partial_upsert(df, table_dir):
        original_upsert(df.filter(df.close > 80), table_dir)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bars, "upsert_bars", fail_after_partial_upsert)
        bars.bar_backfill(spark, data_dir, store_dir, settings=ONE_YEAR)

    with pytest.raises(bars.MissingBarsError, match="not known to be whole"):
        load_bar_rows(spark, store_dir)
    retry_df = bars.bar_backfill(spark, data_dir, store_dir, settings=ONE_YEAR)
    assert collect_sorted_rows(retry_df) == [
        ("A", YEAR_START, days_ago(1), BACKFILLED, 89, 89.0)
    ]
