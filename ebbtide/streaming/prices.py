"""Streaming signals and returns from the bar feed.

Both jobs deduplicate each batch to one bar per symbol and date before grouping by symbol.
Keyed state in Python would cause skew by sending every refetch of a hot symbol through one task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.settings import AS_OF
from ebbtide.sources.bars import BAR_KEY, BAR_VALUE_COLUMNS, clean_bars
from ebbtide.sources.schemas import RAW_BARS_SCHEMA
from ebbtide.sources.storage import ensure_checkpoint_dir, find_paths
from ebbtide.streaming.tables import (
    get_latest_rows,
    read_monthly_versions,
    read_row_versions,
    upsert_batch,
    upsert_monthly,
)

CLOSES_SCHEMA = "symbol string, et_date date, close double, ts timestamp, seq bigint"
BAR_RETURNS_SCHEMA = (
    f"{CLOSES_SCHEMA}, prev_date date, log_return double, next_signal int"
)
STORED_MONTHS_SCHEMA = "symbol string, months array<date>"
SIGNALS_SCHEMA = """
    symbol string, prev_prev_date date, prev_date date, prev_prev_close double, prev_close double,
    lag_return double, signal int
"""


def _compute_next_signals(last_two_closes: DataFrame) -> DataFrame:
    """Compute the next signal for each symbol that has two closes."""
    prev_prev_close = F.col("prev_prev_close")
    prev_close = F.col("prev_close")
    return (
        last_two_closes.groupBy("symbol")
        .agg(
            F.min("et_date").alias("prev_prev_date"),
            F.max("et_date").alias("prev_date"),
            F.min_by("close", "et_date").alias("prev_prev_close"),
            F.max_by("close", "et_date").alias("prev_close"),
        )
        .filter(F.col("prev_prev_date") < F.col("prev_date"))
        .withColumn("lag_return", F.log(prev_close / prev_prev_close))
        .withColumn("signal", F.when(prev_close > prev_prev_close, -1).otherwise(1))
    )


def stream_signals(
    spark: SparkSession,
    bars_dir: str,
    output_dir: str,
    as_of: date = AS_OF,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Maintain each symbol's next signal in ``signals``, writing a row whenever a batch changes it.

    Bars dated ``as_of`` or later are incomplete. They are held in state and take effect once the
    job resumes with a later date, even if no new files have arrived. Only each symbol's two latest
    complete bars are retained, so a late or revised bar applies only if it is one of those, and
    ``as_of`` cannot move backwards.
    """
    signals_dir = f"{output_dir}/signals"
    state_dir = f"{output_dir}/signal_closes"

    # Write an empty bars file for each new as_of date to trigger a batch for that date.
    trigger_dir = f"{output_dir}/signal_days"
    as_of_dates = [
        path.split("/")[-2] for path in find_paths(spark, f"{trigger_dir}/*/_SUCCESS")
    ]
    if as_of_dates and str(as_of) < as_of_dates[-1]:
        raise ValueError(
            f"The signals are already those of {as_of_dates[-1]}, which is after {as_of}"
        )
    if str(as_of) not in as_of_dates:
        empty_bars = spark.read.schema(RAW_BARS_SCHEMA).parquet()
        empty_bars.write.mode("overwrite").parquet(f"{trigger_dir}/{as_of}")

    def upsert_signals(raw_bars: DataFrame, batch_id: int) -> None:
        # Alternate between two state directories so a replayed batch finds its input state intact.
        prev_state_dir, new_state_dir = (
            f"{state_dir}/{n % 2}" for n in (batch_id - 1, batch_id)
        )
        prev_state = spark.read.schema(CLOSES_SCHEMA).parquet(
            *find_paths(spark, prev_state_dir)
        )

        is_complete = F.col("et_date") < as_of
        newest_first = Window.partitionBy("symbol").orderBy(F.desc("et_date"))
        candidates = raw_bars.unionByName(
            prev_state.drop("et_date"), allowMissingColumns=True
        )
        (
            clean_bars(candidates)
            .withColumn("age", F.count_if(is_complete).over(newest_first))
            .filter(F.col("age") <= 2)
            .select(*prev_state.columns)
            .write.mode("overwrite")
            .parquet(new_state_dir)
        )

        new_state = spark.read.schema(CLOSES_SCHEMA).parquet(new_state_dir)
        existing = get_latest_rows(
            read_row_versions(spark, signals_dir, SIGNALS_SCHEMA, batch_id), ["symbol"]
        )
        changed = _compute_next_signals(new_state.filter(is_complete)).subtract(
            existing
        )
        upsert_batch(changed, batch_id, signals_dir, ["symbol"])

    (
        spark.readStream.schema(RAW_BARS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(bars_dir)
        .select("seq", "symbol", "ts", *BAR_VALUE_COLUMNS)
        .unionByName(
            spark.readStream.schema(RAW_BARS_SCHEMA).parquet(f"{trigger_dir}/*")
        )
        .writeStream.foreachBatch(upsert_signals)
        .option("checkpointLocation", f"{output_dir}/checkpoints/signals")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return get_latest_rows(
        read_row_versions(spark, signals_dir, SIGNALS_SCHEMA), ["symbol"]
    )


def stream_bar_returns(
    spark: SparkSession, bars_dir: str, output_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Maintain every daily close, its log return and the resulting signal in ``bar_returns``.

    A late or revised bar updates its own row and the following row. Only changed rows are
    written. ``bar_months`` indexes the months in which each symbol has bars, so a batch reads only
    the months of its own bars and, for each symbol, the nearest month on either side.
    """
    ensure_checkpoint_dir(spark)
    table_dir = f"{output_dir}/bar_returns"
    months_dir = f"{output_dir}/bar_months"

    def upsert_returns(raw_bars: DataFrame, batch_id: int) -> None:
        incoming = (
            clean_bars(raw_bars)
            .select(
                *BAR_KEY,
                "close",
                "ts",
                "seq",
                F.trunc("et_date", "month").alias("month"),
            )
            .checkpoint()
        )

        def is_incoming_or_adjacent(month: Column, index: Column) -> Column:
            neighbours = F.array(
                F.get("months", index - 1), month, F.get("months", index + 1)
            )
            return F.arrays_overlap("arrivals", neighbours)

        stored_months = get_latest_rows(
            read_row_versions(spark, months_dir, STORED_MONTHS_SCHEMA, batch_id),
            ["symbol"],
        )
        symbol_months = (
            incoming.groupBy("symbol")
            .agg(F.collect_set("month").alias("arrivals"))
            .join(stored_months, "symbol", "left")
            .withColumn("known", F.coalesce("months", F.array()))
            .withColumn("months", F.sort_array(F.array_union("known", "arrivals")))
            .checkpoint()
        )
        index_updates = symbol_months.filter(F.col("months") != F.col("known")).select(
            "symbol", "months"
        )
        upsert_batch(index_updates, batch_id, months_dir, ["symbol"])

        lookup_keys = symbol_months.select(
            "symbol",
            F.explode(F.filter("months", is_incoming_or_adjacent)).alias("month"),
        )
        months_to_read = [
            row.month for row in lookup_keys.select("month").distinct().collect()
        ]
        existing = read_monthly_versions(
            spark, table_dir, BAR_RETURNS_SCHEMA, months_to_read, batch_id
        ).join(lookup_keys, ["symbol", "month"], "left_semi")

        # Keep the latest bar per date, breaking ties by latest version. An incoming row has a null
        # batch_id, so a stored duplicate takes precedence over it.
        by_recency = Window.partitionBy("symbol").orderBy(
            "et_date", "ts", "seq", "batch_id"
        )
        by_date = Window.partitionBy("symbol").orderBy("et_date")
        derived_values = F.struct("prev_date", "log_return")
        is_new = F.col("batch_id").isNull()
        changed = (
            existing.unionByName(incoming, allowMissingColumns=True)
            .withColumn("next_date", F.lead("et_date").over(by_recency))
            .filter(~F.col("next_date").eqNullSafe(F.col("et_date")))
            .withColumns(
                {
                    "as_stored": derived_values,
                    "follows_new": F.lag(is_new).over(by_date),
                    "prev_date": F.lag("et_date").over(by_date),
                    "log_return": F.log(F.col("close") / F.lag("close").over(by_date)),
                }
            )
            .filter(
                is_new | (F.col("follows_new") & (derived_values != F.col("as_stored")))
            )
            .withColumn("next_signal", F.when(F.col("log_return") > 0, -1).otherwise(1))
            .drop("batch_id", "next_date", "as_stored", "follows_new")
        )
        upsert_monthly(changed, batch_id, table_dir, BAR_KEY)

    (
        spark.readStream.schema(RAW_BARS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(bars_dir)
        .writeStream.foreachBatch(upsert_returns)
        .option("checkpointLocation", f"{output_dir}/checkpoints/bar_returns")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    versions = read_monthly_versions(spark, table_dir, BAR_RETURNS_SCHEMA)
    return get_latest_rows(versions, BAR_KEY).drop("ts", "seq", "month")
