"""Track the date ranges for which a stored bar table is complete.

A missing bar may mean a holiday, a trading halt or a date that was never fetched; only the last
invalidates a backtest. The table therefore records every fetched range, even if it had no bars.
A range applies to one symbol, or to the whole market if its symbol is null. Bounds are inclusive.

Ranges are recorded only after their bars are written, and each update writes a complete new version
of the metadata, so an interrupted job can never mark a range covered without its bars. Adjacent
ranges are merged, so a symbol's range count grows with its coverage gaps, not with each refresh.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.sources.storage import find_latest_version, write_version

RANGES_SCHEMA = "symbol string, from_date date, to_date date, origin string"
RANGE_COLUMNS = ["symbol", "from_date", "to_date", "origin"]

# A refresh overwrites bars and a backfill only inserts, so refreshes take precedence on overlap.
REFRESHED, BACKFILLED = ORIGINS = ("refreshed", "backfilled")

# Sentinel bounds for open-ended ranges.
FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(9000, 1, 1)
ONE_DAY = timedelta(days=1)


def has_coverage_metadata(spark: SparkSession, table_dir: str) -> bool:
    """Return whether the table has coverage metadata."""
    return bool(find_latest_version(spark, f"{table_dir}/_coverage"))


def read_covered_ranges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table's covered ranges; the result is empty if it has no coverage metadata."""
    return spark.read.schema(RANGES_SCHEMA).parquet(
        *find_latest_version(spark, f"{table_dir}/_coverage")
    )


def build_market_ranges(
    spark: SparkSession, bounds: list[tuple[date, date]], origin: str = REFRESHED
) -> DataFrame:
    """Build a market-wide range for each (start, end) date pair."""
    ranges = F.array(*[_literal_range(start, end, origin) for start, end in bounds])
    null_symbol = F.lit(None).cast("string").alias("symbol")
    return spark.range(1, numPartitions=1).select(null_symbol, F.inline(ranges))


def mark_covered(ranges: DataFrame, table_dir: str) -> None:
    """Add ranges to the table's coverage metadata. Their bars must already be written."""
    existing = read_covered_ranges(ranges.sparkSession, table_dir)
    write_version(merge_ranges(existing.unionByName(ranges)), f"{table_dir}/_coverage")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ranges into a minimal non-overlapping set per symbol, preserving dates and origins."""
    return _sweep_ranges(ranges).filter(F.col("origin").isNotNull())


def split_ranges_by_origin(
    covered: DataFrame, symbols: DataFrame, start: date, end: date
) -> DataFrame:
    """Split each symbol's dates from ``start`` to ``end`` into maximal ranges of a single origin.

    The origin is null for dates covered by neither a symbol-level nor a market-wide range.
    """
    symbols = symbols.select("symbol").distinct()
    market_ranges = [
        (start, end, "uncovered"),
        *_collect_market_coverage(covered, start, end),
    ]
    market_ranges = F.inline(F.array(*[_literal_range(*row) for row in market_ranges]))
    symbol_ranges = covered.join(symbols, "symbol", "left_semi")
    ranges = symbols.select("symbol", market_ranges).unionByName(symbol_ranges)
    clipped_bounds = {
        "from_date": F.greatest("from_date", F.lit(start)),
        "to_date": F.least("to_date", F.lit(end)),
    }
    return _sweep_ranges(ranges.withColumns(clipped_bounds))


def find_market_gaps(
    covered: DataFrame, start: date, end: date
) -> list[tuple[date, date]]:
    """Return the gaps in market-wide coverage from ``start`` to ``end``."""
    gaps, next_date = [], start
    for from_date, to_date, _ in _collect_market_coverage(covered, start, end):
        gaps.append((next_date, from_date - ONE_DAY))
        next_date = to_date + ONE_DAY
    return [
        (gap_start, gap_end)
        for gap_start, gap_end in [*gaps, (next_date, end)]
        if gap_start <= gap_end
    ]


def join_ranges(bars: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join bars to ranges on symbol and date, renaming the range's symbol to ``range_symbol``."""
    ranges = ranges.withColumnRenamed("symbol", "range_symbol")
    in_range = F.col("et_date").between(F.col("from_date"), F.col("to_date"))
    return bars.join(ranges, (F.col("symbol") == F.col("range_symbol")) & in_range, how)


def _literal_range(*values: date | str) -> Column:
    return F.struct(
        *[F.lit(value).alias(name) for name, value in zip(RANGE_COLUMNS[1:], values)]
    )


def _collect_market_coverage(
    covered: DataFrame, start: date, end: date
) -> list[tuple[date, date, str]]:
    """Collect the market-wide ranges that overlap the given dates, sorted by date.

    The result is bounded by the number of calendar days, so it is safe to collect to the driver.
    """
    overlaps = (F.col("to_date") >= start) & (F.col("from_date") <= end)
    rows = covered.filter(F.col("symbol").isNull() & overlaps).drop("symbol").collect()
    return sorted(map(tuple, rows))


def _sweep_ranges(ranges: DataFrame) -> DataFrame:
    """Run a sweep line over each symbol's ranges, starting a new range when the origin changes.

    Range starts and ends are first aggregated into net counts per date, so each window partition
    has at most one row per date. Dates outside any range with a known origin get a null origin.
    """
    day, origin = F.col("day"), F.col("origin")
    boundary_events = F.array(
        F.struct(F.col("from_date").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("to_date", 1).alias("day"), F.lit(-1).alias("step")),
    )
    by_day = Window.partitionBy("symbol").orderBy(day)
    origin_changed = F.lag(day).over(by_day).isNull() | ~origin.eqNullSafe(
        F.lag(origin).over(by_day)
    )
    return (
        ranges.filter(F.col("from_date") <= F.col("to_date"))
        .select("symbol", origin, F.inline(boundary_events))
        .groupBy("symbol", day)
        .agg(
            *[
                F.sum(F.when(origin == name, F.col("step"))).alias(name)
                for name in ORIGINS
            ]
        )
        .withColumn(
            "origin",
            F.coalesce(
                *[F.when(F.sum(name).over(by_day) > 0, name) for name in ORIGINS]
            ),
        )
        .withColumn("is_border", origin_changed | F.lead(day).over(by_day).isNull())
        .filter(F.col("is_border"))
        .select("symbol", day, F.date_sub(F.lead(day).over(by_day), 1), origin)
        .toDF(*RANGE_COLUMNS)
        .filter(F.col("to_date").isNotNull())
    )
