"""Streaming jobs that build rebalance plans, deduplicate orders and join launches to orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import to_market_date
from ebbtide.functions.skew import salted_join
from ebbtide.operators.launches import ACCOUNT_DAY_KEY, label_launches
from ebbtide.operators.portfolio import resolve_account_holdings
from ebbtide.operators.rebalance import plan_position_transitions, size_targets
from ebbtide.settings import Settings
from ebbtide.sources.bars import load_bars
from ebbtide.sources.broker import parse_positions
from ebbtide.sources.logs import RUN_MARKERS_SCHEMA
from ebbtide.sources.schemas import (
    ACCOUNTS_SCHEMA,
    ASSETS_SCHEMA,
    BROKER_ORDERS_SCHEMA,
    BROKER_POSITIONS_SCHEMA,
    MARKET_SESSIONS_SCHEMA,
    RUN_RECORDS_SCHEMA,
    RUN_REQUESTS_SCHEMA,
    UNIVERSE_SCHEMA,
    WEIGHTS_SCHEMA,
)
from ebbtide.sources.storage import ensure_checkpoint_dir, find_paths

# Scheduler timeout for a run. A run cannot create orders after this limit.
RUN_TIME_LIMIT = timedelta(minutes=5)

PLANS_SCHEMA = """
    account_id bigint, et_date date, symbol string, signal int, transition string,
    current_qty bigint, target_qty bigint, delta bigint, batch_id bigint
"""
PLAN_COLUMNS = ["symbol", "signal", "transition", "current_qty", "target_qty", "delta"]
PLAN_MARKERS_SCHEMA = "account_id bigint, et_date date, batch_id bigint"


def stream_rebalance(
    spark: SparkSession,
    requests_dir: str,
    data_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Process the launch stream, write one plan per account and day, and return all stored plans.

    A live launch inside the order window starts a run, unless the run records, ``run_markers`` or
    ``plan_markers`` already show a success for that account and day. A successful run is written
    to ``plans`` and gets a plan marker. A run with invalid settings or an error is written only to
    ``failed_runs``, so the next launch retries it.
    """
    ensure_checkpoint_dir(spark)
    markers_dir = f"{output_dir}/plan_markers"
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    assets = spark.read.schema(ASSETS_SCHEMA).parquet(f"{data_dir}/assets.parquet")
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )
    run_records = spark.read.schema(RUN_RECORDS_SCHEMA).parquet(
        f"{data_dir}/run_records.parquet"
    )
    marker_paths = find_paths(spark, f"{output_dir}/run_markers")
    run_markers = spark.read.schema(RUN_MARKERS_SCHEMA).json(
        marker_paths, mode="FAILFAST"
    )

    holdings = resolve_account_holdings(accounts, universe, weights).checkpoint()
    positions = parse_positions(positions)
    recorded_successes = (
        run_records.filter(~F.col("dry_run") & ~F.col("any_failure"))
        .unionByName(run_markers, allowMissingColumns=True)
        .select("account_id", F.col("et_run_date").alias("et_date"))
    )

    def process_batch(launches: DataFrame, batch_id: int) -> None:
        # Use the batch's dates (usually just one) to prune the bars and marker partitions read.
        batch_dates = [
            row.et_date for row in launches.select("et_date").distinct().collect()
        ]
        if not batch_dates:
            return

        # Exclude this batch's own markers so that a replay produces the same plans.
        partition_paths = find_paths(
            spark, f"{markers_dir}/et_date={{{','.join(map(str, batch_dates))}}}"
        )
        reader = spark.read.schema(PLAN_MARKERS_SCHEMA)
        reader = reader.option("basePath", markers_dir) if partition_paths else reader
        markers = reader.parquet(*partition_paths).filter(F.col("batch_id") < batch_id)
        completed_runs = recorded_successes.unionByName(
            markers.select(*ACCOUNT_DAY_KEY)
        )
        pending_runs = (
            launches.groupBy(*ACCOUNT_DAY_KEY)
            .agg(F.min("requested_at").alias("requested_at"))
            .join(
                completed_runs.filter(F.col("et_date").isin(batch_dates)),
                ACCOUNT_DAY_KEY,
                "left_anti",
            )
            .checkpoint()
        )

        pending_holdings = salted_join(
            holdings, pending_runs, ["account_id"], "symbol", rows_per_slice=10_000
        )
        pending_holdings = pending_holdings.withColumn(
            "as_of", F.col("et_date")
        ).checkpoint()
        bars = load_bars(
            spark, data_dir, settings.signal_start(min(batch_dates)), max(batch_dates)
        )
        targets = size_targets(pending_holdings, assets, bars, batch_dates, settings)
        plans = (
            plan_position_transitions(targets, positions, settings)
            .select(*ACCOUNT_DAY_KEY, *PLAN_COLUMNS, "error")
            .checkpoint()
        )

        plan_summaries = plans.groupBy(*ACCOUNT_DAY_KEY).agg(
            F.count("*").alias("n_symbols"), F.min("error").alias("error")
        )
        failure_reason = F.when(F.col("n_symbols").isNull(), "bad_settings").otherwise(
            F.col("error")
        )
        run_results = plan_summaries.join(
            pending_runs, ACCOUNT_DAY_KEY, "right"
        ).withColumn("error", failure_reason)
        failed_runs = run_results.filter(F.col("error").isNotNull())
        successful_runs = run_results.filter(F.col("error").isNull()).drop("error")

        valid_plans = plans.join(failed_runs, ACCOUNT_DAY_KEY, "left_anti").drop(
            "error"
        )
        for df, table_dir in (
            (valid_plans, f"{output_dir}/plans"),
            (successful_runs, markers_dir),
        ):
            (
                df.withColumn("batch_id", F.lit(batch_id))
                .hint("rebalance", "et_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("et_date", "batch_id")
                .parquet(table_dir)
            )
        failed_runs.write.mode("overwrite").parquet(
            f"{output_dir}/failed_runs/batch_id={batch_id}"
        )

    requests = (
        spark.readStream.schema(RUN_REQUESTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(requests_dir)
    )
    (
        label_launches(requests, sessions, settings)
        .filter((F.col("status") == "in_window") & ~F.col("dry_run"))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/plans")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    stored_plans = spark.read.schema(PLANS_SCHEMA).parquet(
        *find_paths(spark, f"{output_dir}/plans")
    )
    return stored_plans.select(*ACCOUNT_DAY_KEY, *PLAN_COLUMNS)


def stream_order_dedup(
    spark: SparkSession, orders_dir: str, output_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Deduplicate the order stream by account and client order id, appending to ``order_keys``.

    A retry reuses its key under a new order id, possibly much later, so the state never expires.
    """
    table_dir = f"{output_dir}/order_keys"
    deduplicated_orders = (
        spark.readStream.schema(BROKER_ORDERS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(orders_dir)
        .filter(F.col("client_order_id") != "")
        .select("account_id", "client_order_id", "id", "symbol", "created_at")
        .dropDuplicates(["account_id", "client_order_id"])
    )
    (
        deduplicated_orders.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/order_keys")
        .trigger(availableNow=True)
        .start(table_dir)
        .awaitTermination()
    )
    return spark.read.schema(deduplicated_orders.schema).parquet(table_dir)


def stream_launch_orders(
    spark: SparkSession,
    requests_dir: str,
    orders_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Join live launches to the orders they may have placed, appending to ``launch_orders``.

    An order matches if it has the same account, its key contains the launch date, and it was
    created within the run's time limit. Either side of the stream-stream join can arrive first.
    """
    table_dir = f"{output_dir}/launch_orders"

    # Time buckets are as wide as the run time limit, so an order is in its launch's bucket or the
    # next. Joining on the bucket reduces skew and avoids matching against an account's full history.
    bucket_seconds = int(RUN_TIME_LIMIT.total_seconds())
    launch_bucket = F.floor(F.unix_seconds("requested_at") / bucket_seconds)
    key_prefix = f"{settings.order_key_prefix}-"
    launches = (
        spark.readStream.schema(RUN_REQUESTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(requests_dir)
        .filter(~F.col("dry_run").eqNullSafe(True))
        .select("request_id", "account_id", "requested_at")
        .distinct()
        .select(
            "*",
            F.concat(
                F.lit(key_prefix), to_market_date("requested_at").cast("string")
            ).alias("prefix"),
            F.explode(F.array(launch_bucket, launch_bucket + 1)).alias("slot"),
        )
    )
    orders = (
        spark.readStream.schema(BROKER_ORDERS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(orders_dir)
        .filter(F.col("client_order_id").startswith(key_prefix))
        .select(
            "id",
            "account_id",
            "created_at",
            F.substring("client_order_id", 1, len(f"{key_prefix}yyyy-MM-dd")).alias(
                "prefix"
            ),
            F.floor(F.unix_seconds("created_at") / bucket_seconds).alias("slot"),
        )
        .distinct()
    )

    requested_at = F.col("requested_at")
    matches = (
        launches.join(orders, ["account_id", "prefix", "slot"])
        .filter(
            F.col("created_at").between(requested_at, requested_at + RUN_TIME_LIMIT)
        )
        .select("request_id", "id", "account_id", "requested_at")
        # An order whose creation time was corrected has two records that can both match.
        .dropDuplicates(["request_id", "id"])
    )
    (
        matches.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoints/launch_orders")
        .trigger(availableNow=True)
        .start(table_dir)
        .awaitTermination()
    )
    return spark.read.schema(matches.schema).parquet(table_dir)
