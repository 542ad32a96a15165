"""Classify launches of the daily run against the order window and detect missed sessions.

An account's scheduler launches the run many times a day. Only a live launch inside the order
window may trade, and a day is complete only after a live run succeeds.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import to_market_date
from ebbtide.settings import Settings
from ebbtide.sources.schemas import (
    MARKET_SESSIONS_SCHEMA,
    RUN_RECORDS_SCHEMA,
    RUN_REQUESTS_SCHEMA,
)

ACCOUNT_DAY_KEY = ["account_id", "et_date"]


def label_launches(
    requests: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Add each launch's New York date, order window, and status relative to that window.

    The window is offset from each session's close, so it accounts for early closes and daylight
    saving time. Both bounds are inclusive. ``requests`` may be a streaming DataFrame.
    """
    requested_at = F.col("requested_at")
    close_ts = F.col("close_ts")
    is_open = (F.col("open_ts") <= requested_at) & (requested_at < close_ts)
    window_bounds = {
        "window_start": F.when(
            is_open, close_ts - timedelta(minutes=settings.window_opens_minutes)
        ),
        "window_end": F.when(
            is_open, close_ts - timedelta(minutes=settings.window_ends_minutes)
        ),
    }
    status = (
        F.when(F.col("window_start").isNull(), "market_closed")
        .when(requested_at < F.col("window_start"), "too_early")
        .when(requested_at > F.col("window_end"), "missed")
        .otherwise("in_window")
    )
    return (
        requests.fillna({"dry_run": False})
        .withColumn("et_date", to_market_date(requested_at))
        .join(F.broadcast(sessions), "et_date", "left")
        .withColumns(window_bounds)
        .withColumn("status", status)
        .drop("open_ts", "close_ts")
    )


def _summarize_daily_runs(run_records: DataFrame) -> DataFrame:
    """Aggregate live runs per account and day into a success flag and a failure count."""
    return (
        run_records.filter(~F.col("dry_run"))
        .groupBy("account_id", F.col("et_run_date").alias("et_date"))
        .agg(
            F.bool_or(~F.col("any_failure")).alias("succeeded"),
            F.count_if("any_failure").alias("n_failed"),
        )
    )


def session_windows(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Label every launch ``market_closed``, ``too_early``, ``in_window`` or ``missed``."""
    requests = spark.read.schema(RUN_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/run_requests.parquet"
    )
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )
    return label_launches(requests.distinct(), sessions, settings).select(
        "request_id", "account_id", "et_date", "status", "window_start", "window_end"
    )


def unprocessed_runs(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the first live, in-window launch for each account and day with no successful run."""
    requests = spark.read.schema(RUN_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/run_requests.parquet"
    )
    run_records = spark.read.schema(RUN_RECORDS_SCHEMA).parquet(
        f"{data_dir}/run_records.parquet"
    )
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )

    daily_launches = (
        label_launches(requests, sessions, settings)
        .filter((F.col("status") == "in_window") & ~F.col("dry_run"))
        .select(*ACCOUNT_DAY_KEY, "request_id", "requested_at")
        .distinct()
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.min_by("request_id", F.struct("requested_at", "request_id")).alias(
                "request_id"
            ),
            F.min("requested_at").alias("requested_at"),
            F.count("*").alias("n_requests"),
        )
    )
    return (
        daily_launches.join(_summarize_daily_runs(run_records), ACCOUNT_DAY_KEY, "left")
        .fillna({"succeeded": False, "n_failed": 0})
        .filter(~F.col("succeeded"))
        .drop("succeeded")
    )


def missed_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find sessions with no successful run between each account's first and last launch.

    The strategy's edge is small and requires daily trading, so each missed session is reported
    with a ``reason`` and a ``streak`` count of consecutive misses.
    """
    requests = spark.read.schema(RUN_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/run_requests.parquet"
    )
    run_records = spark.read.schema(RUN_RECORDS_SCHEMA).parquet(
        f"{data_dir}/run_records.parquet"
    )
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )

    expected_sessions = (
        requests.groupBy("account_id")
        .agg(F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
        .withColumn(
            "et_date",
            F.explode(F.sequence(to_market_date("first"), to_market_date("last"))),
        )
        .join(F.broadcast(sessions), "et_date", "left_semi")
    )
    daily_launches = (
        label_launches(requests, sessions, settings)
        .filter(~F.col("dry_run"))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(F.bool_or(F.col("status") == "in_window").alias("in_window"))
    )
    reason = (
        F.when(F.col("succeeded"), None)
        .when(F.col("n_failed") > 0, "failed")
        .when(F.col("in_window"), "no_record")
        .when(~F.col("in_window"), "outside_window")
        .otherwise("not_launched")
    )

    account_window = Window.partitionBy("account_id").orderBy("et_date")
    last_success = F.max(
        F.when(F.col("succeeded"), F.col("session_no")).otherwise(0)
    ).over(account_window)
    return (
        expected_sessions.join(daily_launches, ACCOUNT_DAY_KEY, "left")
        .join(_summarize_daily_runs(run_records), ACCOUNT_DAY_KEY, "left")
        .withColumn("session_no", F.row_number().over(account_window).cast("bigint"))
        .withColumns({"reason": reason, "streak": F.col("session_no") - last_success})
        .filter(F.col("reason").isNotNull())
        .select(*ACCOUNT_DAY_KEY, "reason", "streak")
    )
