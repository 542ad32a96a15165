"""Order history storage, partitioned so that daily merge cost does not grow with the history.

The table holds the latest state of each order, partitioned by ``is_open`` and then by creation
``month``. Open orders therefore sit in the small ``is_open=true`` partition, the only one that
their daily refetch rewrites. An order changes partition when its status or creation time changes,
so both columns are safe for partition pruning. Three small tables are stored under ``_index``:

- ``ids``: the id hash and month of each finalized order, used to find the few months that hold
  existing versions of incoming orders, even if their creation times have since been corrected
- ``keys``: every dated order key seen in a record, partitioned by the month in the key
- ``files``: the feed files that have been merged

Extra entries in the first two are harmless, so they are written before the history. The third is
written after it. A merge can therefore be interrupted at any point and safely rerun.
"""

import re
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import to_market_date
from ebbtide.settings import get_trading_date
from ebbtide.sources.storage import (
    create_marker,
    ensure_checkpoint_dir,
    find_paths,
    publish_staged_partitions,
    read_table,
    replace_partitions,
    write_partitions,
)

# An order in any other status is still open.
FINAL_STATUSES = ["filled", "canceled", "expired", "rejected", "replaced"]

ORDER_TABLE_SCHEMA = """
    id string, account_id bigint, created_at timestamp, submitted_at timestamp, filled_at timestamp,
    symbol string, side string, qty bigint, filled_qty bigint,
    time_in_force string, order_type string, status string,
    limit_price double, filled_avg_price double, client_order_id string,
    fetched_at timestamp,
    as_sent struct<
        created_at: timestamp, qty: string, filled_qty: string,
        limit_price: string, filled_avg_price: string
    >,
    is_open boolean, month date
"""
PARTITION_COLUMNS = ["is_open", "month"]
SORT_ORDER = ["created_at", "id"]
UNDATED_MONTH = date(1970, 1, 1)

ID_INDEX_SCHEMA = "id_hash bigint, month date"
ORDER_KEYS_SCHEMA = "account_id bigint, client_order_id string, key_month string"
FEED_FILES_SCHEMA = "path string, length bigint, modificationTime timestamp"
# Captures the year and month of the first date in an order key.
KEY_MONTH_PATTERN = r"([0-9]{4}-[0-9]{2})-[0-9]{2}"


def with_partition_columns(orders: DataFrame) -> DataFrame:
    """Add the non-null partition columns ``is_open`` and ``month`` to parsed orders."""
    is_open = F.coalesce(~F.col("status").isin(FINAL_STATUSES), F.lit(True))
    month = F.coalesce(
        F.trunc(to_market_date("created_at"), "month"), F.lit(UNDATED_MONTH)
    )
    return orders.withColumns({"is_open": is_open, "month": month})


def created_between(after: datetime, until: datetime) -> Column:
    """Return a predicate for ``after < created_at <= until`` that also prunes month partitions."""
    month_bounds = [get_trading_date(ts).replace(day=1) for ts in (after, until)]
    created_at = F.col("created_at")
    return (
        F.col("month").between(*month_bounds)
        & (created_at > after)
        & (created_at <= until)
    )


def in_partitions(partitions: list[Row]) -> Column:
    """Return a predicate that matches orders in the given (``is_open``, ``month``) partitions."""
    open_months = [partition.month for partition in partitions if partition.is_open]
    final_months = [
        partition.month for partition in partitions if not partition.is_open
    ]
    is_open, month = F.col("is_open"), F.col("month")
    return is_open & month.isin(open_months) | ~is_open & month.isin(final_months)


def has_history(spark: SparkSession, table_dir: str) -> bool:
    """Return whether the initial merge completed. Later merges never leave the table unreadable."""
    return bool(find_paths(spark, f"{table_dir}/_index/_CREATED"))


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read all orders, or no rows if the table is missing. Filter by partition to limit the scan."""
    if find_paths(spark, f"{table_dir}/month=*"):
        raise ValueError(
            f"{table_dir} has an older layout; merge the feed into a new folder"
        )
    return read_table(spark, table_dir, ORDER_TABLE_SCHEMA, PARTITION_COLUMNS)


def recover_interrupted_merge(spark: SparkSession, table_dir: str) -> None:
    """Publish partitions staged by an interrupted merge. Every writer calls this before reading."""
    publish_staged_partitions(spark, table_dir, PARTITION_COLUMNS, SORT_ORDER)


def compare_with_history(incoming: DataFrame, table_dir: str) -> DataFrame:
    """Return the post-merge state and ``change`` type of each parsed, deduplicated incoming order.

    ``change`` is ``new`` if the order is not stored, ``updated`` if it was fetched later than the
    stored row, and otherwise ``outdated``, in which case the stored row is returned. ``stored_in``
    is the order's current partition. Only open orders and months matched in the id index are read.
    """
    spark = incoming.sparkSession
    ensure_checkpoint_dir(spark)
    history = read_history(spark, table_dir)
    incoming = with_partition_columns(incoming).checkpoint()
    if not has_history(spark, table_dir) and not find_paths(
        spark, f"{table_dir}/is_open=*"
    ):
        null_partition = F.lit(None).cast(history.select(*PARTITION_COLUMNS).schema)
        return incoming.withColumns(
            {"change": F.lit("new"), "stored_in": null_partition}
        )

    id_index = spark.read.schema(ID_INDEX_SCHEMA).parquet(
        *find_paths(spark, f"{table_dir}/_index/ids")
    )
    index_matches = id_index.join(
        incoming.select(F.xxhash64("id").alias("id_hash")), "id_hash", "left_semi"
    )
    months = [row.month for row in index_matches.select("month").distinct().collect()]
    existing = history.filter(F.col("is_open") | F.col("month").isin(months))

    row_struct = F.struct(*history.columns)
    stored = F.col("stored")
    change_type = (
        F.when(stored.isNull(), "new")
        .when(F.col("fetched_at") > stored.fetched_at, "updated")
        .otherwise("outdated")
    )
    stored_partition = F.struct(
        *[stored[name].alias(name) for name in PARTITION_COLUMNS]
    )
    return (
        incoming.join(
            existing.join(incoming, "id", "left_semi").select(
                "id", row_struct.alias("stored")
            ),
            "id",
            "left",
        )
        .select(
            F.when(change_type == "outdated", stored)
            .otherwise(row_struct)
            .alias("state"),
            change_type.alias("change"),
            F.when(stored.isNotNull(), stored_partition).alias("stored_in"),
        )
        .select("state.*", "change", "stored_in")
        .checkpoint()
    )


def apply_changes(changes: DataFrame, table_dir: str) -> None:
    """Upsert new and updated orders from ``compare_with_history`` into the affected partitions."""
    _write_changed_orders(changes.filter(F.col("change") != "outdated"), table_dir)
    create_marker(changes.sparkSession, f"{table_dir}/_index/_CREATED")


def _write_changed_orders(upserts: DataFrame, table_dir: str) -> None:
    spark = upserts.sparkSession
    history = read_history(spark, table_dir)
    target_partition = F.struct(*PARTITION_COLUMNS)
    partitions = upserts.select(
        F.inline(F.array_compact(F.array(target_partition, "stored_in")))
    )
    affected_partitions = partitions.distinct().collect()
    if not affected_partitions:
        return

    orders_to_index = upserts.filter(
        ~F.col("is_open") & ~target_partition.eqNullSafe(F.col("stored_in"))
    )
    index_entries = orders_to_index.select(F.xxhash64("id").alias("id_hash"), "month")
    index_entries.hint("rebalance").write.mode("append").parquet(
        f"{table_dir}/_index/ids"
    )

    upserts = upserts.select(*history.columns)
    if find_paths(spark, f"{table_dir}/is_open=*"):
        unchanged = history.filter(in_partitions(affected_partitions)).join(
            upserts, "id", "left_anti"
        )
        partition_dirs = [
            f"is_open={str(row.is_open).lower()}/month={row.month}"
            for row in affected_partitions
        ]
        replace_partitions(
            unchanged.unionByName(upserts),
            table_dir,
            PARTITION_COLUMNS,
            SORT_ORDER,
            partition_dirs,
        )
    else:
        write_partitions(
            upserts.hint("rebalance", *PARTITION_COLUMNS),
            table_dir,
            PARTITION_COLUMNS,
            SORT_ORDER,
        )


def record_order_keys(records: DataFrame, table_dir: str) -> None:
    """Append the dated order keys of raw records, including outdated ones, to the key index."""
    key_month = F.regexp_extract("client_order_id", KEY_MONTH_PATTERN, 1).alias(
        "key_month"
    )
    (
        records.select("account_id", "client_order_id", key_month)
        .filter(F.col("key_month") != "")
        .distinct()
        .hint("rebalance", "key_month")
        .sortWithinPartitions("key_month", "client_order_id")
        .write.mode("append")
        .partitionBy("key_month")
        .parquet(f"{table_dir}/_index/keys")
    )


def read_order_keys(spark: SparkSession, table_dir: str, day_prefix: str) -> DataFrame:
    """Read the indexed order keys for the month in ``day_prefix``. May contain duplicates."""
    partition_dir = f"{table_dir}/_index/keys/key_month={re.search(KEY_MONTH_PATTERN, day_prefix)[1]}"
    return spark.read.schema(ORDER_KEYS_SCHEMA).parquet(
        *find_paths(spark, partition_dir)
    )


def find_new_feed_files(
    spark: SparkSession, feed_dir: str, table_dir: str
) -> DataFrame:
    """Recursively list the unmerged files in ``feed_dir`` without opening the merged ones.

    Files are detected by arrival rather than event time, so late records are never missed. A file
    that was replaced after being merged counts as new again once it contains readable records.
    """
    ensure_checkpoint_dir(spark)
    merged = spark.read.schema(FEED_FILES_SCHEMA).parquet(
        *find_paths(spark, f"{table_dir}/_index/files")
    )
    uri = F.col("_metadata.file_path").alias("uri")
    feed_files = spark.read.load(feed_dir, "binaryFile", recursiveFileLookup=True)
    unmerged = (
        feed_files.select(*merged.columns, uri)
        .join(merged, merged.columns, "left_anti")
        .checkpoint()
    )

    replaced_paths = [
        row.path for row in unmerged.join(merged, "path", "left_semi").collect()
    ]
    if replaced_paths:
        lenient_reader = spark.read.schema("id string").option(
            "ignoreCorruptFiles", True
        )
        readable_files = (
            lenient_reader.parquet(*replaced_paths).select(uri).distinct().checkpoint()
        )
        unmerged = unmerged.join(merged, "path", "left_anti").unionByName(
            unmerged.filter(F.col("path").isin(replaced_paths)).join(
                readable_files, "uri", "left_semi"
            )
        )
    return unmerged.select(*merged.columns)


def note_feed_files(files: DataFrame, table_dir: str) -> None:
    """Mark feed files as merged by appending them to the file index."""
    files.coalesce(1).write.mode("append").parquet(f"{table_dir}/_index/files")
