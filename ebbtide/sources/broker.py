"""Parse, merge, list and export broker positions and orders.

The broker sends numbers as strings and enum values in inconsistent formats. Fetches overlap, so
the same order appears multiple times as its state changes.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import (
    PLAIN_DECIMAL_PATTERN,
    parse_plain_decimal,
    format_utc_timestamp,
)
from ebbtide.settings import AS_OF, RUN_TIME
from ebbtide.sources import order_store
from ebbtide.sources.order_store import FINAL_STATUSES
from ebbtide.sources.schemas import (
    BROKER_ORDERS_SCHEMA,
    BROKER_POSITIONS_SCHEMA,
    UNIVERSE_SCHEMA,
)
from ebbtide.sources.storage import find_paths, new_output_dir

# Per-account order limits for snapshots and reports, and the report's lookback period.
OPEN_ORDERS_LIMIT = 50
RECENT_ORDERS_LIMIT = 10
RECENT_PERIOD = timedelta(days=7)

# The fields of an order export, in file order.
EXPORT_FIELDS = [
    "created_at",
    "submitted_at",
    "filled_at",
    "symbol",
    "side",
    "qty",
    "filled_qty",
    "time_in_force",
    "type",
    "status",
    "limit_price",
    "filled_avg_price",
    "client_order_id",
    "id",
]
EXPORT_RECORD_SCHEMA = ", ".join(f"{name} string" for name in EXPORT_FIELDS)
EXPORT_FILE_SCHEMA = f"{EXPORT_RECORD_SCHEMA}, account_id bigint"

# Client order IDs are free text. Embedded quotes are escaped by doubling, and an explicit line
# separator stops Spark from rewriting line breaks inside quoted fields.
EXPORT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
}

# Columns whose raw broker values are preserved for the export.
RAW_VALUE_COLUMNS = [
    "created_at",
    "qty",
    "filled_qty",
    "limit_price",
    "filled_avg_price",
]


def _normalize_enum(col_name: str) -> Column:
    """``buy`` for any of the broker's spellings: ``buy``, ``BUY`` or ``OrderSide.BUY``."""
    return F.lower(F.substring_index(col_name, ".", -1))


def _parse_whole_shares(col_name: str) -> Column:
    """Truncate a decimal string toward zero, avoiding a double so large quantities stay exact."""
    integer_part = F.substring_index(col_name, ".", 1)
    return F.when(
        F.col(col_name).rlike(PLAIN_DECIMAL_PATTERN), integer_part.try_cast("bigint")
    )


def parse_positions(broker_positions: DataFrame) -> DataFrame:
    """Parse raw positions into typed columns and derive the signed and available quantities.

    Short quantities may arrive positive or negative, so the sign is derived from the side alone.
    """
    qty = F.coalesce(_parse_whole_shares("qty"), F.lit(0))
    return broker_positions.select(
        "account_id",
        "symbol",
        _normalize_enum("side").alias("side"),
        qty.alias("qty"),
        F.when(_normalize_enum("side") == "short", -F.abs(qty))
        .otherwise(F.abs(qty))
        .alias("signed_qty"),
        F.abs(F.coalesce(_parse_whole_shares("qty_available"), qty)).alias(
            "available_qty"
        ),
        parse_plain_decimal(F.col("avg_entry_price")).alias("avg_entry_price"),
        parse_plain_decimal(F.col("market_value")).alias("market_value"),
        parse_plain_decimal(F.col("unrealized_pl")).alias("unrealized_pl"),
        F.coalesce(parse_plain_decimal(F.col("unrealized_plpc")), F.lit(0.0)).alias(
            "unrealized_plpc"
        ),
    )


def parse_orders(records: DataFrame) -> DataFrame:
    """Parse raw order records into typed columns.

    Enums are normalized, timestamps are truncated to seconds and quantities to whole shares, and
    ``filled_qty`` defaults to 0.
    """
    return records.select(
        "id",
        "account_id",
        F.date_trunc("second", "created_at").alias("created_at"),
        F.date_trunc("second", "submitted_at").alias("submitted_at"),
        F.date_trunc("second", "filled_at").alias("filled_at"),
        "symbol",
        _normalize_enum("side").alias("side"),
        _parse_whole_shares("qty").alias("qty"),
        F.coalesce(_parse_whole_shares("filled_qty"), F.lit(0)).alias("filled_qty"),
        _normalize_enum("time_in_force").alias("time_in_force"),
        _normalize_enum("order_type").alias("order_type"),
        _normalize_enum("status").alias("status"),
        parse_plain_decimal(F.col("limit_price")).alias("limit_price"),
        parse_plain_decimal(F.col("filled_avg_price")).alias("filled_avg_price"),
        F.nullif("client_order_id", F.lit("")).alias("client_order_id"),
        "fetched_at",
        F.struct(*RAW_VALUE_COLUMNS).alias("as_sent"),
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each order.

    Records with the same ID and fetch time are exact duplicates, so ties cannot mix values from
    different versions of an order.
    """
    value_columns = [name for name in records.columns if name != "id"]
    return records.groupBy("id").agg(
        *[F.max_by(name, "fetched_at").alias(name) for name in value_columns]
    )


def read_feed_files(files: DataFrame, feed_dir: str) -> DataFrame:
    """Read raw records from the given feed files. The feed may be a directory or a single file."""
    spark = files.sparkSession
    paths = sorted(row.path for row in files.select("path").collect())
    reader = spark.read.schema(BROKER_ORDERS_SCHEMA)
    if paths and paths != find_paths(spark, feed_dir):
        reader = reader.option("basePath", feed_dir)
    return reader.parquet(*paths)


def load_orders(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    *,
    created: tuple[datetime, datetime] | None = None,
    open_only: bool = False,
) -> DataFrame:
    """Load each order's latest state as a typed row, using the cheapest complete source.

    An explicit ``history_dir``, maintained by ``merge_order_history``, is read as is. By default,
    ``order_history`` in ``data_dir`` is read and combined with any feed files not yet merged.
    If the history table does not exist, the raw feed is deduplicated instead.

    ``created`` filters to orders created in the range (start, end], and ``open_only`` to open
    orders. Both filters prune partitions when reading the history table.
    """
    predicate = order_store.created_between(*created) if created else F.lit(True)
    predicate &= F.col("is_open") if open_only else F.lit(True)
    table_dir = history_dir or f"{data_dir}/order_history"
    feed_dir = f"{data_dir}/broker_orders.parquet"

    if order_store.has_history(spark, table_dir):
        orders = order_store.read_history(spark, table_dir)
        if history_dir is None and find_paths(spark, feed_dir):
            new_files = order_store.find_new_feed_files(spark, feed_dir, table_dir)
            if not new_files.isEmpty():
                incoming = parse_orders(
                    get_latest_records(read_feed_files(new_files, feed_dir))
                )
                updates = order_store.compare_with_history(incoming, table_dir).select(
                    orders.columns
                )
                orders = orders.join(updates, "id", "left_anti").unionByName(updates)
    else:
        records = spark.read.schema(BROKER_ORDERS_SCHEMA).parquet(feed_dir)
        if created:
            # A later fetch may correct the creation time, so keep all records of each candidate.
            candidate_ids = (
                records.filter(F.col("created_at") > created[0]).select("id").distinct()
            )
            records = records.join(candidate_ids, "id", "left_semi")
        orders = order_store.with_partition_columns(
            parse_orders(get_latest_records(records))
        )
    return orders.filter(predicate).drop(*order_store.PARTITION_COLUMNS)


def load_order_keys(
    spark: SparkSession, data_dir: str, day_prefix: str, history_dir: str | None = None
) -> DataFrame:
    """Load every client order ID seen so far that starts with ``day_prefix``, with its account.

    Reads the history table if one exists at ``history_dir``, otherwise the raw feed.
    """
    if history_dir and order_store.has_history(spark, history_dir):
        keys = order_store.read_order_keys(spark, history_dir, day_prefix)
    else:
        keys = spark.read.schema(BROKER_ORDERS_SCHEMA).parquet(
            f"{data_dir}/broker_orders.parquet"
        )
    has_day_prefix = F.col("client_order_id").startswith(day_prefix)
    return keys.filter(has_day_prefix).select("account_id", "client_order_id")


def _get_latest_orders_in_universe(
    orders: DataFrame, universe: DataFrame, limit: int
) -> DataFrame:
    """Return each account's latest orders in its universe, numbered oldest first in ``place``.

    Spark also applies the row number filter before the shuffle, so each task emits at most
    ``limit`` orders per account, even for high-volume accounts.
    """
    account_window = Window.partitionBy("account_id")
    newest_first = account_window.orderBy(F.desc("created_at"), F.desc("id"))
    return (
        orders.join(universe, ["account_id", "symbol"], "left_semi")
        .withColumn("age_rank", F.row_number().over(newest_first))
        .filter(F.col("age_rank") <= limit)
        .withColumn(
            "place", F.row_number().over(account_window.orderBy("created_at", "id"))
        )
    )


def list_open_orders(orders: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the open orders to include in each account's snapshot."""
    active_orders = orders.filter(~F.col("status").isin(FINAL_STATUSES))
    return _get_latest_orders_in_universe(
        active_orders, universe, OPEN_ORDERS_LIMIT
    ).select(
        "account_id",
        "place",
        "id",
        "created_at",
        "symbol",
        "side",
        "qty",
        "filled_qty",
        "time_in_force",
        "status",
        "client_order_id",
    )


def recent_orders(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    history_dir: str | None = None,
) -> DataFrame:
    """Return each account's 10 latest orders of the past week in its universe, oldest first."""
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    start_time = run_time.astimezone(timezone.utc) - RECENT_PERIOD
    orders = load_orders(spark, data_dir, history_dir, created=(start_time, run_time))
    return _get_latest_orders_in_universe(orders, universe, RECENT_ORDERS_LIMIT).select(
        "account_id",
        "place",
        "id",
        "created_at",
        "symbol",
        "side",
        "qty",
        "filled_qty",
        "status",
        "filled_avg_price",
    )


def normalize_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current broker positions as typed rows; invalid decimal strings parse as null."""
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )
    return parse_positions(positions)


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched version of each order as a typed row, with duplicates removed."""
    records = spark.read.schema(BROKER_ORDERS_SCHEMA).parquet(
        f"{data_dir}/broker_orders.parquet"
    )
    return parse_orders(records).drop("as_sent").distinct()


def open_orders(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Return each account's 50 latest open orders in its universe, oldest first."""
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    return list_open_orders(
        load_orders(spark, data_dir, history_dir, open_only=True), universe
    )


def upsert_orders(records: DataFrame, table_dir: str) -> DataFrame:
    """Upsert a batch of raw order records into the history table and return the updated history.

    A record replaces the stored one only if it was fetched later, so batches can arrive out of
    order and replaying a batch rewrites no orders. See ``order_store`` for the table layout.
    """
    spark = records.sparkSession
    order_store.recover_interrupted_merge(spark, table_dir)
    changes = order_store.compare_with_history(
        parse_orders(get_latest_records(records)), table_dir
    )
    order_store.record_order_keys(records, table_dir)
    order_store.apply_changes(changes, table_dir)
    return _read_order_states(spark, table_dir)


def _read_order_states(spark: SparkSession, table_dir: str) -> DataFrame:
    history = order_store.read_history(spark, table_dir)
    return history.drop("fetched_at", "as_sent", *order_store.PARTITION_COLUMNS)


def merge_order_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new feed files into ``order_history`` and return each order's latest state.

    Files merged by an earlier run are not read again, and may be archived or deleted.
    """
    table_dir = (
        f"{output_dir or new_output_dir(spark, 'merge_order_history')}/order_history"
    )
    feed_dir = f"{data_dir}/broker_orders.parquet"
    order_store.recover_interrupted_merge(spark, table_dir)
    new_files = order_store.find_new_feed_files(spark, feed_dir, table_dir)
    if not new_files.isEmpty():
        upsert_orders(read_feed_files(new_files, feed_dir), table_dir)
        order_store.note_feed_files(new_files, table_dir)
    return _read_order_states(spark, table_dir)


def export_orders_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    history_dir: str | None = None,
) -> DataFrame:
    """Export the orders in each account's universe to CSV and return the rows read back.

    Files are written to ``order_exports`` under the report date ``as_of``. Quantities and prices
    keep the broker's raw strings. The account is the last column rather than a partition, so files
    stay evenly sized. Reading them in filename order yields each account's orders oldest first.
    """
    output_dir = output_dir or new_output_dir(spark, "export_orders_csv")
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    orders = load_orders(spark, data_dir, history_dir)
    return write_export(
        orders, universe, f"{output_dir}/order_exports/report_date={as_of}"
    )


def write_export(orders: DataFrame, universe: DataFrame, export_dir: str) -> DataFrame:
    """Write the parsed orders in each account's universe to CSV and read them back."""
    export_rows = (
        orders.withColumns({name: F.col("as_sent")[name] for name in RAW_VALUE_COLUMNS})
        .join(universe, ["account_id", "symbol"], "left_semi")
        .orderBy("account_id", "created_at", "id")
        .withColumnRenamed("order_type", "type")
        .withColumns(
            {
                name: format_utc_timestamp(name)
                for name in ("created_at", "submitted_at", "filled_at")
            }
        )
        .select(*EXPORT_FIELDS, "account_id")
    )
    export_rows.write.mode("overwrite").csv(
        export_dir,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **EXPORT_CSV_OPTIONS,
    )
    return read_export(orders.sparkSession, export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a CSV order export, keeping all order fields as strings."""
    exported = spark.read.schema(EXPORT_FILE_SCHEMA).csv(
        export_dir, multiLine=True, **EXPORT_CSV_OPTIONS
    )
    return exported.select("account_id", *EXPORT_FIELDS)
