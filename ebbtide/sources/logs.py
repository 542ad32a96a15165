"""Append-only JSON logs of account snapshots and successful-run markers.

Both logs are partitioned by New York date. Appends are idempotent, so batches can overlap and jobs
can be retried.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import is_finite, format_utc_timestamp
from ebbtide.settings import RUN_TIME, get_trading_date
from ebbtide.sources.broker import list_open_orders, load_orders, parse_positions
from ebbtide.sources.schemas import (
    ACCOUNTS_SCHEMA,
    BROKER_POSITIONS_SCHEMA,
    RUN_RECORDS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    UNIVERSE_SCHEMA,
)
from ebbtide.sources.storage import (
    append_once,
    ensure_checkpoint_dir,
    find_paths,
    new_output_dir,
)

# Snapshots are taken before and after the daily run, and at market open and close.
SNAPSHOT_LABELS = ("pre", "post", "market_open", "market_close")

# capture_id identifies the capture that wrote an entry, and after_seq is the highest seq imported
# at that time. Both are null for imported entries, whose seq may collide with a captured entry's.
SNAPSHOT_LOG_SCHEMA = f"{SNAPSHOTS_SCHEMA}, capture_id string, after_seq bigint"
LOG_SEQUENCE_SCHEMA = "last_seq bigint, last_import bigint"

# seq comes from the marker's source run record; it is null if the run wrote the marker directly.
RUN_MARKERS_SCHEMA = """
    account_id bigint, et_run_date date, seq bigint, et_run_time timestamp, account_equity double
"""


def append_snapshots(entries: DataFrame, log_dir: str) -> None:
    """Append nested entries to the snapshot log, skipping any that already exist.

    A redelivered entry is an exact duplicate, so only its own date partition is checked. The seq
    high-water mark is written to a sidecar directory first, so that a capture can assign sequence
    numbers without scanning the log.
    """
    if "capture_id" not in entries.columns:
        entries = entries.withColumn("capture_id", F.lit(None).cast("string"))
    last_imported_seq = F.max(F.when(F.col("capture_id").isNull(), F.col("seq")))
    high_water_marks = entries.agg(
        F.max("seq").alias("last_seq"), last_imported_seq.alias("last_import")
    )
    high_water_marks.write.mode("append").json(f"{log_dir}_sequence")
    append_once(entries, log_dir, "et_date", ["seq", "capture_id"])


def list_logged_snapshots(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return one flat row per snapshot log entry, with its equity and position and order counts."""
    equity = F.col("account.equity")
    return (
        spark.read.schema(SNAPSHOT_LOG_SCHEMA)
        .json(log_dir, mode="FAILFAST")
        .select(
            "seq",
            "account_id",
            "taken_at",
            "et_date",
            "label",
            F.when(is_finite(equity), equity).alias("equity"),
            F.array_size("positions").alias("n_positions"),
            F.array_size("open_orders").alias("n_open_orders"),
        )
    )


def append_snapshot_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the snapshots table to ``snapshot_log`` and return a summary row per log entry."""
    output_dir = output_dir or new_output_dir(spark, "append_snapshot_log")
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    append_snapshots(snapshots, f"{output_dir}/snapshot_log")
    return list_logged_snapshots(spark, f"{output_dir}/snapshot_log")


def build_snapshots(
    accounts: DataFrame, positions: DataFrame, open_orders: DataFrame
) -> DataFrame:
    """Build one nested row per account with its balances, positions and the given open orders."""
    position = F.struct(
        "symbol",
        "side",
        "qty",
        "avg_entry_price",
        "market_value",
        "unrealized_pl",
        "unrealized_plpc",
    )
    positions_by_account = positions.groupBy("account_id").agg(
        F.sort_array(F.collect_list(position)).alias("positions")
    )

    order = F.struct(
        format_utc_timestamp("created_at").alias("created_at"),
        "symbol",
        "side",
        "qty",
        "filled_qty",
        "time_in_force",
        "status",
        "client_order_id",
    )
    sorted_orders = F.sort_array(
        F.collect_list(F.struct("place", order.alias("order")))
    )
    orders_by_account = open_orders.groupBy("account_id").agg(
        sorted_orders["order"].alias("open_orders")
    )

    portfolio_value = F.coalesce("portfolio_value", "equity").alias("portfolio_value")
    return (
        accounts.join(positions_by_account, "account_id", "left")
        .join(orders_by_account, "account_id", "left")
        .select(
            "account_id",
            F.struct("equity", "cash", "buying_power", portfolio_value).alias(
                "account"
            ),
            F.coalesce("positions", F.array()).alias("positions"),
            F.coalesce("open_orders", F.array()).alias("open_orders"),
        )
    )


def snapshot_capture(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    label: str = "post",
    history_dir: str | None = None,
) -> DataFrame:
    """Append a snapshot of every account to ``snapshot_log`` and read this capture's entries back.

    New entries are sequenced after all existing ones. Rerunning with the same label and time adds
    only the missing accounts. See ``load_orders`` for ``history_dir``.
    """
    if label not in SNAPSHOT_LABELS:
        raise ValueError(
            f"label must be one of {', '.join(SNAPSHOT_LABELS)}, not {label!r}"
        )
    output_dir = output_dir or new_output_dir(spark, "snapshot_capture")
    log_dir = f"{output_dir}/snapshot_log"
    et_date = get_trading_date(run_time)
    partition_dir = f"{log_dir}/et_date={et_date}"
    capture_id = f"{label}@{run_time.astimezone(timezone.utc).isoformat()}"

    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )

    # Reading an empty path list returns no rows, which handles a log that is still empty.
    high_water_marks = spark.read.schema(LOG_SEQUENCE_SCHEMA).json(
        find_paths(spark, f"{log_dir}_sequence")
    )
    last_seq, last_imported_seq = high_water_marks.agg(
        F.max("last_seq"), F.max("last_import")
    ).first()
    logged_today = spark.read.schema(SNAPSHOT_LOG_SCHEMA).json(
        find_paths(spark, partition_dir)
    )

    all_open_orders = load_orders(spark, data_dir, history_dir, open_only=True)
    open_orders = list_open_orders(all_open_orders, universe)
    entries = (
        build_snapshots(accounts, parse_positions(positions), open_orders)
        .join(
            logged_today.filter(F.col("capture_id") == capture_id),
            "account_id",
            "left_anti",
        )
        .withColumns(
            {
                "seq": F.monotonically_increasing_id() + (last_seq or 0) + 1,
                "taken_at": F.lit(run_time),
                "et_date": F.lit(et_date),
                "label": F.lit(label),
                "capture_id": F.lit(capture_id),
                "after_seq": F.lit(last_imported_seq).cast("bigint"),
            }
        )
    )
    # Checkpoint to materialize seq, which is nondeterministic and could change on a task retry.
    ensure_checkpoint_dir(spark)
    append_snapshots(entries.checkpoint(), log_dir)

    return (
        spark.read.schema(SNAPSHOT_LOG_SCHEMA)
        .option("basePath", log_dir)
        .json(find_paths(spark, partition_dir), mode="FAILFAST")
        .filter(F.col("capture_id") == capture_id)
        .select(
            "account_id",
            "taken_at",
            "et_date",
            "label",
            "account",
            "positions",
            "open_orders",
        )
    )


def write_run_markers(run_records: DataFrame, marker_dir: str) -> None:
    """Write a marker for the earliest successful live run per account and day.

    Existing markers are never overwritten. Days with only dry or failed runs get no marker, so a
    later run retries them.
    """
    sort_key = F.struct("et_run_time", "seq")
    markers = (
        run_records.filter(~F.col("dry_run") & ~F.col("any_failure"))
        .groupBy("account_id", "et_run_date")
        .agg(
            F.min_by("seq", sort_key).alias("seq"),
            F.min("et_run_time").alias("et_run_time"),
            F.min_by("account_equity", sort_key).alias("account_equity"),
        )
    )
    append_once(markers, marker_dir, "et_run_date", ["account_id"])


def write_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write markers for successful runs to ``run_markers`` and return all markers."""
    output_dir = output_dir or new_output_dir(spark, "write_run_log")
    run_records = spark.read.schema(RUN_RECORDS_SCHEMA).parquet(
        f"{data_dir}/run_records.parquet"
    )

    write_run_markers(run_records, f"{output_dir}/run_markers")
    markers = spark.read.schema(RUN_MARKERS_SCHEMA).json(
        f"{output_dir}/run_markers", mode="FAILFAST"
    )
    return markers.select(
        "account_id", "et_run_date", "seq", "et_run_time", "account_equity"
    )
