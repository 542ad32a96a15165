"""Cleaning, storage, incremental refresh and data quality checks for daily price bars.

The feed contains every refetch of every bar, so it can be heavily skewed toward popular symbols.
Each job first aggregates by symbol and date, which benefits from map-side partial aggregation. That
leaves at most one row per symbol and day, so per-symbol windows stay small regardless of feed size.

The stored table is trusted only for date ranges recorded as covered; see ``coverage``.
"""

from datetime import date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import is_finite, to_market_date
from ebbtide.settings import AS_OF, MARKET_ZONE, Settings
from ebbtide.sources import coverage
from ebbtide.sources.coverage import FIRST_DATE, LAST_DATE, ONE_DAY
from ebbtide.sources.schemas import (
    MARKET_SESSIONS_SCHEMA,
    RAW_BARS_SCHEMA,
    UNIVERSE_SCHEMA,
)
from ebbtide.sources.storage import (
    ensure_checkpoint_dir,
    find_paths,
    new_output_dir,
    publish_staged_partitions,
    read_table,
    replace_partitions,
    write_partitions,
)

BAR_KEY = ["symbol", "et_date"]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Stored bars are partitioned by month and sorted by symbol, so date filters prune partitions and
# symbol filters prune row groups.
BAR_TABLE_SCHEMA = """
    symbol string, et_date date,
    open double, high double, low double, close double, volume double, month date
"""


class MissingBarsError(LookupError):
    """The stored table does not cover the dates that a job needs, and there is no feed."""


def _timestamp_on_or_after(day: date) -> Column:
    """Build a lower bound on ``ts`` rather than the derived date, to allow predicate pushdown."""
    return F.col("ts") >= datetime.combine(day, time(), MARKET_ZONE)


def clean_bars(
    raw_bars: DataFrame,
    start: date | None = None,
    end: date | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Deduplicate the feed to one valid bar per symbol and New York date in ``[start, end)``.

    A bar is valid if its close is finite and positive. The valid bar with the latest timestamp is
    kept, along with its ``ts`` and ``seq``; ties are broken by latest arrival. NaN becomes null.
    ``first_close`` is the day's first valid close to arrive, before any revision. With
    ``latest_only``, bars are deduplicated by symbol alone, across all dates.
    """
    if start is not None:
        raw_bars = raw_bars.filter(_timestamp_on_or_after(start))
    if end is not None:
        raw_bars = raw_bars.filter(~_timestamp_on_or_after(end))

    # Aggregate each column separately so Spark can prune unused ones. Since seq is unique, they
    # all select the same bar.
    recency = F.struct("ts", "seq")
    return (
        raw_bars.filter(is_finite("close") & (F.col("close") > 0))
        .withColumn("et_date", to_market_date("ts"))
        .groupBy(["symbol"] if latest_only else BAR_KEY)
        .agg(
            *([F.max("et_date").alias("et_date")] if latest_only else []),
            *[
                F.nanvl(F.max_by(name, recency), F.lit(None)).alias(name)
                for name in BAR_VALUE_COLUMNS
            ],
            F.max("ts").alias("ts"),
            F.max_by("seq", recency).alias("seq"),
            F.min_by("close", "seq").alias("first_close"),
        )
    )


def load_bars(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    *,
    latest_only: bool = False,
    table_dir: str | None = None,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Load cleaned bars in ``[start, end)``, optionally filtered to ``symbols``.

    Covered dates are read from ``table_dir`` (default: ``bars`` in ``data_dir``), scanning only the
    month partitions in range. All other dates fall back to the feed, so a new, stale or incomplete
    table gives the same bars as the feed alone. If there is no feed, uncovered dates raise
    ``MissingBarsError``, except that omitting ``end`` reads to the end of the table.
    ``latest_only`` keeps each symbol's latest bar in the range without shuffling the others.
    """
    table_dir = table_dir or f"{data_dir}/bars"
    feed_dir = f"{data_dir}/raw_bars.parquet"
    if coverage.has_coverage_metadata(spark, table_dir):
        last = end - ONE_DAY if end else LAST_DATE
        bars = _read_bars_with_feed_fallback(
            spark, table_dir, feed_dir, start or FIRST_DATE, last, symbols
        )
        if latest_only:
            latest_aggs = [
                F.max_by(name, "et_date").alias(name)
                for name in ("et_date", *BAR_VALUE_COLUMNS)
            ]
            bars = bars.groupBy("symbol").agg(*latest_aggs)
    elif find_paths(spark, table_dir) and not find_paths(spark, feed_dir):
        raise MissingBarsError(
            f"{table_dir} is not known to be whole, and {feed_dir} is missing"
        )
    else:
        bars = clean_bars(
            spark.read.schema(RAW_BARS_SCHEMA).parquet(feed_dir),
            start,
            end,
            latest_only,
        )
    if symbols is not None:
        bars = bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS)


def _read_stored_bars(
    spark: SparkSession, table_dir: str, first: date, last: date
) -> DataFrame:
    """Read stored bars from ``first`` to ``last`` inclusive, without checking coverage."""
    table = read_table(spark, table_dir, BAR_TABLE_SCHEMA, ["month"])
    partition_filter = F.col("month").between(first.replace(day=1), last)
    return table.filter(partition_filter & F.col("et_date").between(first, last)).drop(
        "month"
    )


def _read_bars_with_feed_fallback(
    spark: SparkSession,
    table_dir: str,
    feed_dir: str,
    first: date,
    last: date,
    symbols: DataFrame | None,
) -> DataFrame:
    """Read covered dates from the stored table and fall back to the feed for the rest."""
    covered_ranges = coverage.read_covered_ranges(spark, table_dir)
    stored_bars = _read_stored_bars(spark, table_dir, first, last)
    gaps = coverage.find_market_gaps(covered_ranges, first, last)
    gap_scope = "the whole market"
    if gaps and symbols is not None:
        symbol_ranges = coverage.split_ranges_by_origin(
            covered_ranges, symbols, first, last
        )
        first_uncovered = (
            symbol_ranges.filter(F.col("origin").isNull())
            .orderBy("from_date", "symbol")
            .first()
        )
        if first_uncovered is None:
            return stored_bars
        gap_scope = f"all symbols; {first_uncovered.symbol} is uncovered from {first_uncovered.from_date}"
    if not gaps:
        return stored_bars

    if not find_paths(spark, feed_dir):
        gap_start, gap_end = gaps[0]
        if first < gap_start and gap_end == LAST_DATE:
            return stored_bars
        raise MissingBarsError(
            f"{table_dir} does not cover {gap_start} to {gap_end} for {gap_scope}, "
            f"and {feed_dir} is missing. Run bar_backfill or bar_ingest on a feed of those dates."
        )

    in_gaps = reduce(or_, [F.col("et_date").between(*gap) for gap in gaps])
    return (
        stored_bars.filter(~in_gaps)
        .unionByName(
            coverage.join_ranges(
                stored_bars.filter(in_gaps), covered_ranges, "left_semi"
            )
        )
        .unionByName(_read_uncovered_bars(feed_dir, gaps, covered_ranges))
    )


def _read_uncovered_bars(
    feed_dir: str, gaps: list[tuple[date, date]], covered_ranges: DataFrame
) -> DataFrame:
    """Read cleaned feed bars in market-wide coverage gaps, excluding per-symbol covered ranges."""
    in_gaps = reduce(
        or_,
        [
            _timestamp_on_or_after(first) & ~_timestamp_on_or_after(last + ONE_DAY)
            for first, last in gaps
        ],
    )
    raw_bars = covered_ranges.sparkSession.read.schema(RAW_BARS_SCHEMA).parquet(
        feed_dir
    )
    feed_bars = clean_bars(raw_bars.filter(in_gaps)).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )
    return coverage.join_ranges(feed_bars, covered_ranges, "left_anti")


def bar_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the stored bar table from the feed and return its contents.

    Writes cleaned bars to ``bars``, and rows with an invalid close to ``rejected_bars`` with a
    reason. Coverage ends the day before ``as_of`` or the feed's last date (which may be
    incomplete), whichever is earlier.
    """
    output_dir = output_dir or new_output_dir(spark, "bar_ingest")
    raw_bars = spark.read.schema(RAW_BARS_SCHEMA).parquet(
        f"{data_dir}/raw_bars.parquet"
    )

    reject_reason = (
        F.when(F.col("close").isNull(), "missing_close")
        .when(~is_finite("close"), "close_not_finite")
        .when(F.col("close") <= 0, "close_not_positive")
    )
    rejected_bars = raw_bars.withColumn("reason", reject_reason).filter(
        F.col("reason").isNotNull()
    )
    rejected_bars.write.mode("overwrite").parquet(f"{output_dir}/rejected_bars")

    (
        clean_bars(raw_bars)
        .select(
            *BAR_KEY, *BAR_VALUE_COLUMNS, F.trunc("et_date", "month").alias("month")
        )
        .hint("rebalance", "month")
        .sortWithinPartitions("month", *BAR_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(f"{output_dir}/bars")
    )
    last_month_paths = find_paths(spark, f"{output_dir}/bars/month=*")[-1:]
    max_date_row = (
        spark.read.schema("et_date date")
        .parquet(*last_month_paths)
        .agg(F.max("et_date"))
        .first()
    )
    last_complete_date = min(max_date_row[0] or FIRST_DATE, as_of) - ONE_DAY
    ingested_ranges = coverage.build_market_ranges(
        spark, [(FIRST_DATE, last_complete_date)]
    )
    coverage.mark_covered(ingested_ranges, f"{output_dir}/bars")
    return (
        spark.read.schema(BAR_TABLE_SCHEMA).parquet(f"{output_dir}/bars").drop("month")
    )


def upsert_bars(bars: DataFrame, table_dir: str) -> None:
    """Upsert cleaned bars by symbol and date, creating the table if needed.

    Only month partitions with changes are rewritten, so upserting the same bars again is a no-op.
    Coverage is not updated; use ``backfill_ranges`` to upsert bars and record their coverage.
    """
    spark = bars.sparkSession
    bars = bars.select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, F.trunc("et_date", "month").alias("month")
    )

    publish_staged_partitions(spark, table_dir, ["month"], BAR_KEY)
    if not find_paths(spark, f"{table_dir}/month=*"):
        write_partitions(bars.hint("rebalance", "month"), table_dir, ["month"], BAR_KEY)
        return

    ensure_checkpoint_dir(spark)
    bars = bars.checkpoint()
    # Collect only the distinct months to the driver; as literals they enable partition pruning.
    incoming_months = [row.month for row in bars.select("month").distinct().collect()]
    table = spark.read.schema(BAR_TABLE_SCHEMA).parquet(table_dir)
    changed_bars = bars.subtract(table.filter(F.col("month").isin(incoming_months)))
    changed_months = [
        row.month for row in changed_bars.select("month").distinct().collect()
    ]
    if not changed_months:
        return

    merged_bars = table.join(bars, BAR_KEY, "left_anti").unionByName(bars)
    merged_bars = merged_bars.filter(F.col("month").isin(changed_months))
    replace_partitions(merged_bars, table_dir, ["month"], BAR_KEY)


def backfill_ranges(raw_bars: DataFrame, ranges: DataFrame, table_dir: str) -> None:
    """Upsert feed bars within the given per-symbol date ranges, then mark the ranges as covered.

    ``ranges`` follows ``coverage.RANGES_SCHEMA`` and may contain duplicates or overlaps.
    """
    ensure_checkpoint_dir(ranges.sparkSession)
    ranges = coverage.merge_ranges(ranges).checkpoint()
    first, last = ranges.agg(F.min("from_date"), F.max("to_date")).first()
    if first is not None:
        feed_bars = clean_bars(raw_bars, first, last + ONE_DAY)
        upsert_bars(coverage.join_ranges(feed_bars, ranges, "left_semi"), table_dir)
        coverage.mark_covered(ranges, table_dir)


def bar_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    whole_market: bool = False,
) -> DataFrame:
    """Backfill the ``bars`` table in ``output_dir`` for a backtest of the universe symbols.

    Only uncovered dates in the lookback period are read from the feed, so covered bars are left
    unchanged and a rerun skips the feed entirely. Returns each symbol's lookback split into
    ``refreshed`` or ``backfilled`` date ranges, with the bar count and last close of each.
    ``whole_market`` also backfills symbols outside the universe, for market-wide research.
    """
    table_dir = f"{output_dir}/bars"
    feed_dir = f"{data_dir}/raw_bars.parquet"
    first = settings.lookback_start(as_of)
    last = as_of - ONE_DAY
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )

    def read_lookback_ranges() -> DataFrame:
        return coverage.split_ranges_by_origin(
            coverage.read_covered_ranges(spark, table_dir), universe, first, last
        )

    covered_ranges = coverage.read_covered_ranges(spark, table_dir)
    if whole_market and (
        gaps := coverage.find_market_gaps(covered_ranges, first, last)
    ):
        upsert_bars(_read_uncovered_bars(feed_dir, gaps, covered_ranges), table_dir)
        coverage.mark_covered(
            coverage.build_market_ranges(spark, gaps, coverage.BACKFILLED), table_dir
        )

    ensure_checkpoint_dir(spark)
    missing_ranges = (
        read_lookback_ranges().filter(F.col("origin").isNull()).checkpoint()
    )
    if not missing_ranges.isEmpty():
        raw_bars = spark.read.schema(RAW_BARS_SCHEMA).parquet(feed_dir)
        backfill_ranges(
            raw_bars,
            missing_ranges.withColumn("origin", F.lit(coverage.BACKFILLED)),
            table_dir,
        )

    return (
        coverage.join_ranges(
            _read_stored_bars(spark, table_dir, first, last),
            read_lookback_ranges(),
            "right",
        )
        .groupBy(F.col("range_symbol").alias("symbol"), *coverage.RANGE_COLUMNS[1:])
        .agg(
            F.count("et_date").alias("n_bars"),
            F.max_by("close", "et_date").alias("last_close"),
        )
    )


def refresh_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert the daily refetch of the last two weeks into the ``bars`` table in ``output_dir``.

    Returns every stored bar with its previous close and a change type: ``inserted``, ``updated``
    (the close changed) or ``kept``. Revisions to older bars are ignored. The two weeks are marked
    as covered market-wide, but any earlier gap between refreshes remains uncovered.
    """
    ensure_checkpoint_dir(spark)
    table_dir = f"{output_dir}/bars"
    start = settings.signal_start(as_of)
    raw_bars = spark.read.schema(RAW_BARS_SCHEMA).parquet(
        f"{data_dir}/raw_bars.parquet"
    )

    publish_staged_partitions(spark, table_dir, ["month"], BAR_KEY)
    in_refresh_months = F.col("month") >= start.replace(day=1)
    old_closes = (
        spark.read.schema(BAR_TABLE_SCHEMA)
        .parquet(*find_paths(spark, table_dir))
        .filter(in_refresh_months)
        .select(*BAR_KEY, F.col("close").alias("old_close"))
        .checkpoint()
    )

    upsert_bars(clean_bars(raw_bars, start, as_of), table_dir)
    coverage.mark_covered(
        coverage.build_market_ranges(spark, [(start, as_of - ONE_DAY)]), table_dir
    )

    table = spark.read.schema(BAR_TABLE_SCHEMA).parquet(table_dir)
    recent_bars = table.filter(in_refresh_months).join(old_closes, BAR_KEY, "left")
    older_bars = table.filter(~in_refresh_months).withColumn(
        "old_close", F.col("close")
    )
    change_type = (
        F.when(F.col("old_close").isNull(), "inserted")
        .when(F.col("close") != F.col("old_close"), "updated")
        .otherwise("kept")
    )
    return older_bars.unionByName(recent_bars).select(
        *BAR_KEY, "close", "old_close", change_type.alias("change")
    )


def scan_bars(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    table_dir: str | None = None,
) -> DataFrame:
    """Load bars for the universe symbols over the backtest lookback period before ``as_of``.

    Covered dates are read from the stored table and the rest from the feed.
    See ``load_bars``.
    """
    start = settings.lookback_start(as_of)
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    return load_bars(
        spark, data_dir, start, as_of, table_dir=table_dir, symbols=universe
    )


def bar_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Summarize each universe symbol's lookback history, to catch mistyped symbols."""
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )

    account_counts = universe.groupBy("symbol").agg(
        F.count_distinct("account_id").alias("n_accounts")
    )
    bar_stats = (
        load_bars(
            spark, data_dir, settings.lookback_start(as_of), as_of, symbols=universe
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            F.min("et_date").alias("first_date"),
            F.max("et_date").alias("last_date"),
        )
    )
    return (
        account_counts.join(bar_stats, "symbol", "left")
        .fillna({"n_bars": 0})
        .withColumn("has_bars", F.col("n_bars") > 0)
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per symbol, to validate the feed before a backtest.

    Each raw row is either invalid, superseded or kept as that day's bar. A day counts as revised if
    its valid closes differ, lost if it has no valid close, off-calendar if the market was closed,
    and a bad range if the close is outside the bar's low and high.
    """
    raw_bars = spark.read.schema(RAW_BARS_SCHEMA).parquet(
        f"{data_dir}/raw_bars.parquet"
    )
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )

    close = F.col("close")
    valid_close = F.when(is_finite(close) & (close > 0), close)
    recency = F.when(close.isNotNull(), F.struct("ts", "seq"))
    low = F.nanvl("low", F.lit(None))
    high = F.nanvl("high", F.lit(None))
    daily_stats = (
        raw_bars.withColumn("close", valid_close)
        .groupBy("symbol", to_market_date("ts").alias("et_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count(close).alias("n_valid"),
            (F.min(close) < F.max(close)).alias("revised"),
            F.max_by((close < low) | (close > high), recency).alias("bad_range"),
        )
    )

    calendar = sessions.select("et_date", F.lit(True).alias("is_session"))
    has_bar = F.col("n_valid") > 0
    return (
        daily_stats.join(F.broadcast(calendar), "et_date", "left")
        .groupBy("symbol")
        .agg(
            F.sum("n_rows").alias("n_raw"),
            F.sum(F.col("n_rows") - F.col("n_valid")).alias("n_invalid"),
            F.count_if(has_bar).alias("n_days"),
            (F.sum("n_valid") - F.count_if(has_bar)).alias("n_superseded"),
            F.count_if("revised").alias("n_revised_days"),
            F.count_if(~has_bar).alias("n_lost_days"),
            F.count_if(has_bar & F.col("is_session").isNull()).alias("n_off_calendar"),
            F.count_if("bad_range").alias("n_bad_range"),
        )
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of trading sessions with no bar, where a "daily" return spans multiple days."""
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )

    symbol_window = Window.partitionBy("symbol").orderBy("et_date")
    consecutive_bars = load_bars(spark, data_dir).select(
        "symbol",
        F.lag("et_date").over(symbol_window).alias("before_date"),
        F.col("et_date").alias("after_date"),
        F.log(F.col("close") / F.lag("close").over(symbol_window)).alias("gap_return"),
    )
    days_between = F.sequence(F.date_add("before_date", 1), F.date_sub("after_date", 1))
    return (
        consecutive_bars.filter(F.datediff("after_date", "before_date") > 1)
        .withColumn("et_date", F.explode(days_between))
        .join(F.broadcast(sessions), "et_date", "left_semi")
        .groupBy("symbol", "before_date", "after_date")
        .agg(
            F.min("et_date").alias("first_missing"),
            F.max("et_date").alias("last_missing"),
            F.count("*").alias("n_missing"),
            F.first("gap_return").alias("gap_return"),
        )
    )
