"""Streaming equity, drawdown and positions per account, from snapshots and order updates."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import is_finite, to_market_date
from ebbtide.operators.fills import POSITION_KEY
from ebbtide.operators.launches import ACCOUNT_DAY_KEY
from ebbtide.operators.performance import get_daily_equity
from ebbtide.settings import Settings
from ebbtide.sources.broker import parse_orders
from ebbtide.sources.order_store import FINAL_STATUSES
from ebbtide.sources.schemas import BROKER_ORDERS_SCHEMA, SNAPSHOTS_SCHEMA
from ebbtide.sources.storage import ensure_checkpoint_dir
from ebbtide.streaming.tables import (
    get_latest_rows,
    read_monthly_versions,
    read_row_versions,
    upsert_batch,
    upsert_monthly,
)

DAILY_EQUITY_SCHEMA = (
    "account_id bigint, et_date date, seq bigint, label string, equity double"
)
DRAWDOWNS_SCHEMA = """
    account_id bigint, n_snapshots bigint, last_taken_at timestamp,
    equity double, high_water double, drawdown_pct double
"""
POSITIONS_SCHEMA = """
    account_id bigint, symbol string,
    n_orders bigint, position_qty bigint, n_open bigint, open_qty bigint
"""
POSITION_TOTAL_COLUMNS = ["n_orders", "position_qty", "n_open", "open_qty"]

# The contribution of each order's latest record to its position totals.
ORDER_CONTRIBUTIONS_SCHEMA = f"id string, fetched_at timestamp, {POSITIONS_SCHEMA}"


def stream_daily_equity(
    spark: SparkSession,
    snapshots_dir: str,
    output_dir: str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Maintain each account's daily equity in ``daily_equity``, including the day in progress."""
    table_dir = f"{output_dir}/daily_equity"
    snapshots = (
        spark.readStream.schema(SNAPSHOTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(snapshots_dir)
    )
    (
        get_daily_equity(snapshots)
        .writeStream.outputMode("update")
        .foreachBatch(partial(upsert_batch, table_dir=table_dir, keys=ACCOUNT_DAY_KEY))
        .option("checkpointLocation", f"{output_dir}/checkpoints/daily_equity")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return get_latest_rows(
        read_row_versions(spark, table_dir, DAILY_EQUITY_SCHEMA), ACCOUNT_DAY_KEY
    )


def stream_drawdown_monitor(
    spark: SparkSession,
    snapshots_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Maintain each account's latest equity and drawdown from its high-water mark in ``drawdowns``.

    Unlike the daily report, this uses every snapshot, so it captures intraday peaks.
    """
    table_dir = f"{output_dir}/drawdowns"
    drawdowns = (
        spark.readStream.schema(SNAPSHOTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(snapshots_dir)
        .filter(is_finite("account.equity"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.max("taken_at").alias("last_taken_at"),
            F.max_by("account.equity", F.struct("taken_at", "seq")).alias("equity"),
            F.max("account.equity").alias("high_water"),
        )
        .withColumn(
            "high_water", F.greatest("high_water", F.lit(settings.starting_capital))
        )
        .withColumn("drawdown_pct", (F.col("equity") / F.col("high_water") - 1) * 100)
    )
    (
        drawdowns.writeStream.outputMode("update")
        .foreachBatch(partial(upsert_batch, table_dir=table_dir, keys=["account_id"]))
        .option("checkpointLocation", f"{output_dir}/checkpoints/drawdowns")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return get_latest_rows(
        read_row_versions(spark, table_dir, DRAWDOWNS_SCHEMA), ["account_id"]
    )


def stream_positions(
    spark: SparkSession, orders_dir: str, output_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Maintain the filled and open quantities per account and symbol in ``positions``.

    Order records are cumulative. When a newer one arrives, the job retracts the order's previous
    contribution, stored in ``order_shares``, and adds the new one. Positions are never recomputed
    from their full order history.

    Contributions are partitioned by fetch month, and the streaming state tracks the months in which
    each order was fetched. A batch therefore reads only the months that contain its own orders.
    """
    ensure_checkpoint_dir(spark)
    positions_dir = f"{output_dir}/positions"
    contributions_dir = f"{output_dir}/order_shares"
    fetch_month = F.trunc(to_market_date("fetched_at"), "month")

    def read_contributions(
        orders: DataFrame, months: Column, batch_id: int
    ) -> DataFrame:
        """Read each order's latest stored contribution within its given ``months``."""
        lookup_keys = orders.select("id", F.explode(months).alias("month"))
        months_to_read = [
            row.month for row in lookup_keys.select("month").distinct().collect()
        ]
        versions = read_monthly_versions(
            spark,
            contributions_dir,
            ORDER_CONTRIBUTIONS_SCHEMA,
            months_to_read,
            batch_id,
        )
        return get_latest_rows(
            versions.join(lookup_keys, ["id", "month"], "left_semi"), ["id"]
        )

    def upsert_positions(order_states: DataFrame, batch_id: int) -> None:
        order_states = order_states.checkpoint()
        position_versions = read_row_versions(
            spark, positions_dir, POSITIONS_SCHEMA, before_batch=batch_id
        )

        # An order that is neither a buy nor a sell has direction 0, so it does not affect totals.
        direction = (
            F.when(F.col("side") == "buy", 1)
            .when(F.col("side") == "sell", -1)
            .otherwise(0)
        )
        direction = direction.cast("bigint")
        is_open = (~F.col("status").isin(FINAL_STATUSES)).cast("int")
        unfilled_qty = F.zeroifnull(F.col("qty") - F.col("filled_qty"))
        incoming = parse_orders(order_states).select(
            "id",
            "fetched_at",
            *POSITION_KEY,
            F.abs(direction).alias("n_orders"),
            (direction * F.col("filled_qty")).alias("position_qty"),
            (F.abs(direction) * is_open).alias("n_open"),
            (direction * is_open * unfilled_qty).alias("open_qty"),
            fetch_month.alias("month"),
        )

        # A resting order may be refetched for years. Its contribution is nearly always in one of
        # its two latest months, so older months are read only as a fallback.
        recent_contributions = read_contributions(
            order_states, F.slice("months", 1, 2), batch_id
        ).checkpoint()
        unmatched = order_states.filter(F.size("months") > 2).join(
            recent_contributions, "id", "left_anti"
        )
        upserts = (
            recent_contributions.unionByName(
                read_contributions(unmatched, F.col("months"), batch_id)
            )
            .select("id", F.struct("*").alias("old"))
            .join(incoming, "id", "right")
            .filter(
                F.col("old").isNull() | (F.col("fetched_at") > F.col("old.fetched_at"))
            )
            .checkpoint()
        )
        upsert_monthly(upserts.drop("old"), batch_id, contributions_dir, ["id"])

        retractions = (
            upserts.filter(F.col("old").isNotNull())
            .select("old.*")
            .withColumns({name: -F.col(name) for name in POSITION_TOTAL_COLUMNS})
        )
        sum_exprs = [F.sum(name).alias(name) for name in POSITION_TOTAL_COLUMNS]
        deltas = (
            upserts.drop("old")
            .unionByName(retractions)
            .groupBy(*POSITION_KEY)
            .agg(*sum_exprs)
            .filter(F.greatest(*[F.abs(name) for name in POSITION_TOTAL_COLUMNS]) > 0)
        )
        affected_positions = get_latest_rows(
            position_versions.join(deltas, POSITION_KEY, "left_semi"), POSITION_KEY
        )
        updated_positions = (
            affected_positions.unionByName(deltas)
            .groupBy(*POSITION_KEY)
            .agg(*sum_exprs)
        )
        upsert_batch(updated_positions, batch_id, positions_dir, POSITION_KEY)

    records = (
        spark.readStream.schema(BROKER_ORDERS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(orders_dir)
    )
    latest_exprs = [
        F.max_by(name, "fetched_at").alias(name) for name in records.drop("id").columns
    ]
    (
        records.groupBy("id")
        .agg(
            *latest_exprs,
            F.sort_array(F.collect_set(fetch_month), asc=False).alias("months"),
        )
        .writeStream.outputMode("update")
        .foreachBatch(upsert_positions)
        .option("checkpointLocation", f"{output_dir}/checkpoints/positions")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    positions = get_latest_rows(
        read_row_versions(spark, positions_dir, POSITIONS_SCHEMA), POSITION_KEY
    )
    return positions.filter(F.col("n_orders") > 0)
