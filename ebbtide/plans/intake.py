"""Incremental daily ingestion of broker orders: merge new files and select the run's orders."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.settings import RUN_TIMESTAMP_FORMAT, RUN_TIME, get_trading_date
from ebbtide.sources import order_store
from ebbtide.sources.broker import (
    RECENT_PERIOD,
    get_latest_records,
    read_feed_files,
    parse_orders,
    upsert_orders,
    write_export,
)
from ebbtide.sources.schemas import UNIVERSE_SCHEMA
from ebbtide.sources.storage import create_marker, find_paths

DAILY_ORDERS_SCHEMA = """
    id string, account_id bigint, symbol string, created_at timestamp, status string,
    filled_qty bigint, filled_avg_price double, is_open boolean, is_recent boolean, change string
"""


def get_run_partition_dir(run_time: datetime) -> str:
    """Return the partition path for ``run_time``, relative to an output table's root."""
    run_timestamp = f"{run_time.astimezone(timezone.utc):{RUN_TIMESTAMP_FORMAT}}"
    return f"run_date={get_trading_date(run_time)}/launch={run_timestamp}"


def daily_order_intake(
    spark: SparkSession, feed_dir: str, output_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge new feed files and return the orders that are open, recent or in this batch.

    ``feed_dir`` holds Parquet files of broker records. They are upserted into ``order_history`` in
    ``output_dir``, which stores open orders separately; see ``order_store``. Each row has the
    order's state after the merge and its change type: ``new``, ``updated``, ``outdated`` if the
    stored state was at least as recent, or ``kept`` if the order was not in the batch.

    The result and the batch's file list are written to ``order_intake``, partitioned by run date
    and launch, before the history is modified. Reruns are therefore idempotent, and every run first
    recovers any interrupted merge. Late-arriving files are picked up by a later run.
    """
    history_dir = f"{output_dir}/order_history"
    run_date = get_trading_date(run_time)
    run_time = run_time.astimezone(timezone.utc)
    run_dir = f"{output_dir}/order_intake/{get_run_partition_dir(run_time)}"

    _recover_interrupted_intakes(spark, feed_dir, output_dir)
    if not find_paths(spark, f"{run_dir}/_delivery/_MERGED"):
        files = order_store.find_new_feed_files(spark, feed_dir, history_dir)
        records = read_feed_files(files, feed_dir)
        incoming_orders = parse_orders(get_latest_records(records))
        changes = order_store.compare_with_history(incoming_orders, history_dir)

        is_recent = order_store.created_between(run_time - RECENT_PERIOD, run_time)
        unchanged = (
            order_store.read_history(spark, history_dir)
            .filter(F.col("is_open") | is_recent)
            .join(changes, "id", "left_anti")
            .withColumn("change", F.lit("kept"))
        )
        orders = unchanged.unionByName(changes.drop("stored_in")).withColumn(
            "is_recent", is_recent
        )
        orders = orders.select(StructType.fromDDL(DAILY_ORDERS_SCHEMA).names)
        orders.write.mode("overwrite").parquet(run_dir)
        files.coalesce(1).write.parquet(f"{run_dir}/_delivery/files")

        order_store.record_order_keys(records, history_dir)
        order_store.apply_changes(changes, history_dir)
        order_store.note_feed_files(files, history_dir)
        create_marker(spark, f"{run_dir}/_delivery/_MERGED")

    stored_orders = spark.read.schema(DAILY_ORDERS_SCHEMA).parquet(run_dir)
    return stored_orders.select(F.lit(run_date).alias("run_date"), "*")


def export_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export the orders inserted or updated by the intake at ``run_time`` to ``order_changes``.

    The format matches ``export_orders_csv``. Taking the latest line per order across all runs
    reproduces the full export, while each run reads only the partitions affected by its batch.
    """
    run_partition = get_run_partition_dir(run_time)
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    ingested = spark.read.schema(DAILY_ORDERS_SCHEMA).parquet(
        f"{output_dir}/order_intake/{run_partition}"
    )
    changes = order_store.with_partition_columns(
        ingested.filter(F.col("change").isin("new", "updated"))
    )
    partitions = changes.select(*order_store.PARTITION_COLUMNS).distinct().collect()
    orders = (
        order_store.read_history(spark, f"{output_dir}/order_history")
        .filter(order_store.in_partitions(partitions))
        .join(changes.select("id"), "id", "left_semi")
    )
    return write_export(orders, universe, f"{output_dir}/order_changes/{run_partition}")


def _recover_interrupted_intakes(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> None:
    """Reapply batches whose intake output was written but whose merge may not have completed."""
    history_dir = f"{output_dir}/order_history"
    batch_glob = f"{output_dir}/order_intake/*/*/_delivery"
    order_store.recover_interrupted_merge(spark, history_dir)
    merge_markers = set(find_paths(spark, f"{batch_glob}/_MERGED"))
    for success_marker in find_paths(spark, f"{batch_glob}/files/_SUCCESS"):
        batch_dir = success_marker.removesuffix("/files/_SUCCESS")
        if f"{batch_dir}/_MERGED" not in merge_markers:
            files = spark.read.schema(order_store.FEED_FILES_SCHEMA).parquet(
                f"{batch_dir}/files"
            )
            upsert_orders(read_feed_files(files, feed_dir), history_dir)
            order_store.note_feed_files(files, history_dir)
            create_marker(spark, f"{batch_dir}/_MERGED")
