"""The daily rebalance job for all accounts, and the trading-day workflow that orchestrates it.

These jobs never call a broker. Orders to submit and cancel are written to two append-only JSON
logs, which a downstream system with a broker connection consumes.
"""

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators.launches import label_launches
from ebbtide.operators.performance import summarize_snapshot_log
from ebbtide.operators.portfolio import resolve_account_holdings
from ebbtide.operators.rebalance import (
    plan_position_transitions,
    find_stale_orders,
    apply_pre_trade_checks,
    intended_orders,
    build_run_records,
    size_targets,
)
from ebbtide.plans.intake import (
    daily_order_intake,
    export_order_changes,
    get_run_partition_dir,
)
from ebbtide.plans.report import account_report
from ebbtide.settings import (
    AS_OF,
    RUN_TIMESTAMP_FORMAT,
    MARKET_ZONE,
    RUN_TIME,
    Settings,
    get_trading_date,
)
from ebbtide.sources.bars import load_bars
from ebbtide.sources.broker import (
    export_orders_csv,
    load_order_keys,
    load_orders,
    read_export,
    parse_positions,
)
from ebbtide.sources.logs import RUN_MARKERS_SCHEMA, snapshot_capture
from ebbtide.sources.order_store import FINAL_STATUSES
from ebbtide.sources.schemas import (
    ACCOUNTS_SCHEMA,
    ASSETS_SCHEMA,
    BROKER_POSITIONS_SCHEMA,
    MARKET_SESSIONS_SCHEMA,
    RUN_RECORDS_SCHEMA,
    UNIVERSE_SCHEMA,
    WEIGHTS_SCHEMA,
)
from ebbtide.sources.storage import (
    append_once,
    ensure_checkpoint_dir,
    find_paths,
    new_output_dir,
)

ORDERS_TO_SUBMIT_SCHEMA = """
    account_id bigint, client_order_id string, symbol string, side string, qty bigint,
    intent string, order_type string, time_in_force string, et_run_date date
"""
RUN_OUTCOMES_SCHEMA = """
    account_id bigint, outcome string, n_symbols bigint, n_errors bigint, n_stale bigint,
    n_submit bigint, n_blocked bigint, n_duplicate bigint
"""


def rebalance_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    settings: Settings = Settings(),
    dry_run: bool = False,
    history_dir: str | None = None,
) -> DataFrame:
    """Run the daily rebalance at ``run_time`` and return the outcome for each account.

    An account is skipped if it has ``bad_settings``, if it ``already_ran``, or if the launch is
    outside the order window. Otherwise its outcome is ``failed`` if any symbol had an error and
    ``completed`` if none did; orders for error-free symbols are queued either way. Writes, in order:

    - ``run_log``, with one nested record per account that ran
    - ``run_outcomes``, the returned rows
    - ``orders_to_cancel`` and ``orders_to_submit``, deduplicated against earlier writes
    - ``run_markers`` for completed accounts

    Markers are written last, so the next launch retries failed or interrupted accounts. A dry run
    only requires an open market, and writes only the log and the outcomes. See ``load_orders`` for
    ``history_dir``.
    """
    output_dir = output_dir or new_output_dir(spark, "rebalance_run")
    ensure_checkpoint_dir(spark)
    as_of = get_trading_date(run_time)
    date_partition = f"et_run_date={as_of}"
    launch_partition = (
        f"launch={run_time.astimezone(timezone.utc):{RUN_TIMESTAMP_FORMAT}}"
    )
    launch_partition = (
        f"{date_partition}/mode={'dry' if dry_run else 'live'}/{launch_partition}"
    )
    previous_attempts = find_paths(
        spark, f"{output_dir}/run_outcomes/{launch_partition}/*/_SUCCESS"
    )
    attempt_partition = f"{launch_partition}/attempt={len(previous_attempts) + 1}"

    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    assets = spark.read.schema(ASSETS_SCHEMA).parquet(f"{data_dir}/assets.parquet")
    bars = load_bars(spark, data_dir, settings.signal_start(as_of), as_of)
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )
    sessions = spark.read.schema(MARKET_SESSIONS_SCHEMA).parquet(
        f"{data_dir}/market_sessions.parquet"
    )
    run_records = spark.read.schema(RUN_RECORDS_SCHEMA).parquet(
        f"{data_dir}/run_records.parquet"
    )
    # These partitions don't exist before the day's first launch; an empty path list yields no rows.
    marker_paths = find_paths(spark, f"{output_dir}/run_markers/{date_partition}")
    queued_paths = find_paths(spark, f"{output_dir}/orders_to_submit/{date_partition}")
    markers = spark.read.schema(RUN_MARKERS_SCHEMA).json(marker_paths, mode="FAILFAST")
    queued_orders = spark.read.schema(ORDERS_TO_SUBMIT_SCHEMA).json(
        queued_paths, mode="FAILFAST"
    )

    # Select the accounts to run. An account with valid settings always has at least one holding.
    holdings = resolve_account_holdings(accounts, universe, weights).checkpoint()
    successful_runs = run_records.filter(
        (F.col("et_run_date") == as_of) & ~F.col("dry_run") & ~F.col("any_failure")
    )
    finished_accounts = (
        successful_runs.select("account_id")
        .union(markers.select("account_id"))
        .distinct()
    )
    configured_accounts = holdings.select("account_id").distinct()
    launches = (
        accounts.select("account_id")
        .withColumns({"requested_at": F.lit(run_time), "dry_run": F.lit(dry_run)})
        .join(
            configured_accounts.withColumn("is_configured", F.lit(True)),
            "account_id",
            "left",
        )
        .join(
            finished_accounts.withColumn("is_finished", F.lit(True)),
            "account_id",
            "left",
        )
        .checkpoint()
    )
    status = F.col("status")
    skip_reason = (
        F.when(F.col("is_configured").isNull(), "bad_settings")
        .when(F.col("dry_run"), F.when(status == "market_closed", status))
        .when(F.col("is_finished"), "already_ran")
        .when(status != "in_window", status)
    )
    launches = label_launches(launches, sessions, settings).select(
        "account_id", skip_reason.alias("skipped_for")
    )
    eligible_accounts = launches.filter(F.col("skipped_for").isNull())
    holdings = holdings.join(eligible_accounts, "account_id", "left_semi").withColumn(
        "as_of", F.lit(as_of)
    )

    # Plan the orders and checkpoint the results so that all outputs describe the same orders.
    key_prefix = settings.day_prefix(as_of)
    existing_order_keys = load_order_keys(
        spark, data_dir, key_prefix, history_dir
    ).union(queued_orders.select("account_id", "client_order_id"))
    targets = size_targets(holdings, assets, bars, [as_of], settings)
    decisions = plan_position_transitions(targets, parse_positions(positions), settings)
    decisions = apply_pre_trade_checks(decisions, existing_order_keys).checkpoint()
    open_orders = load_orders(spark, data_dir, history_dir, open_only=True)
    stale_orders = find_stale_orders(
        open_orders, holdings, assets, key_prefix
    ).checkpoint()

    # Write the run log before queuing orders so that every order has an audit record.
    runs = build_run_records(decisions, run_time, dry_run)
    runs.drop("et_run_date").write.mode("overwrite").json(
        f"{output_dir}/run_log/{attempt_partition}"
    )

    decision_counts = decisions.groupBy("account_id").agg(
        F.count("*").alias("n_symbols"),
        F.count_if(F.col("transition") == "error").alias("n_errors"),
        F.count_if(F.col("outcome") == "submit").alias("n_submit"),
        F.count_if(F.col("outcome") == "insufficient_qty").alias("n_blocked"),
        F.count_if(F.col("outcome") == "duplicate").alias("n_duplicate"),
    )
    stale_counts = stale_orders.groupBy("account_id").agg(F.count("*").alias("n_stale"))
    run_outcome = F.when(F.col("n_errors") > 0, "failed").otherwise("completed")
    (
        launches.join(decision_counts, "account_id", "left")
        .join(stale_counts, "account_id", "left")
        .fillna(0)
        .withColumn("outcome", F.coalesce("skipped_for", run_outcome))
        .drop("skipped_for")
        .write.mode("overwrite")
        .parquet(f"{output_dir}/run_outcomes/{attempt_partition}")
    )

    # Queue the orders before marking any account as completed.
    if not dry_run:
        to_cancel = stale_orders.withColumn("et_run_date", F.lit(as_of))
        append_once(to_cancel, f"{output_dir}/orders_to_cancel", "et_run_date", ["id"])
        to_submit = decisions.filter(F.col("outcome") == "submit").select(
            "account_id",
            "client_order_id",
            "symbol",
            "side",
            "qty",
            "intent",
            F.lit("market").alias("order_type"),
            F.lit("cls").alias("time_in_force"),
            F.col("as_of").alias("et_run_date"),
        )
        order_key = ["account_id", "client_order_id"]
        append_once(
            to_submit, f"{output_dir}/orders_to_submit", "et_run_date", order_key
        )

        completed_runs = runs.filter(~F.col("any_failure")).select(
            "account_id", "et_run_date", "et_run_time", "account_equity"
        )
        append_once(
            completed_runs, f"{output_dir}/run_markers", "et_run_date", ["account_id"]
        )

    return spark.read.schema(RUN_OUTCOMES_SCHEMA).parquet(
        f"{output_dir}/run_outcomes/{attempt_partition}"
    )


def submission_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    run_dir: str | None = None,
) -> DataFrame:
    """Reconcile order keys from the ``as_of`` plan and past daily runs with the broker's orders.

    The plan is read from the ``rebalance_run`` output in ``run_dir`` if given, and recomputed
    otherwise. Orders sharing a key are deduplicated to the earliest, preferring non-rejected ones.
    The ``verdict`` is ``held_back``, ``not_sent``, ``rejected``, ``open``, ``unfilled``,
    ``partial`` or ``filled``. Writes the result to ``submission_audit`` and all rejections to
    ``rejected_orders``, both partitioned by ``as_of``.
    """
    output_dir = output_dir or new_output_dir(spark, "submission_audit")
    ensure_checkpoint_dir(spark)
    if run_dir:
        queued_paths = find_paths(
            spark, f"{run_dir}/orders_to_submit/et_run_date={as_of}"
        )
        queued_orders = spark.read.schema(ORDERS_TO_SUBMIT_SCHEMA).json(
            queued_paths, mode="FAILFAST"
        )
        plan = queued_orders.withColumn("outcome", F.lit("submit"))
    else:
        plan = intended_orders(spark, data_dir, as_of, settings)

    order_key = ["account_id", "client_order_id"]
    compare_columns = ["symbol", "side", "qty"]
    status = F.col("status")
    orders = (
        load_orders(spark, data_dir)
        .filter(F.col("client_order_id").startswith(f"{settings.order_key_prefix}-"))
        .select(
            *order_key, "id", "created_at", *compare_columns, "filled_qty", "status"
        )
        .checkpoint()
    )
    rejected_orders = orders.filter(status == "rejected")
    rejected_orders.write.mode("overwrite").parquet(
        f"{output_dir}/rejected_orders/as_of={as_of}"
    )

    order_details = F.struct("id", "status", *compare_columns, "filled_qty")
    broker_summary = orders.groupBy(*order_key).agg(
        F.count("*").alias("n_orders"),
        F.count_if(status == "rejected").alias("n_rejected"),
        F.min_by(
            order_details, F.struct(status == "rejected", "created_at", "id")
        ).alias("standing"),
    )
    planned_orders = plan.select(
        *order_key, "outcome", F.struct(*compare_columns).alias("planned")
    )
    verdict = (
        F.when(status.isNull() & (F.col("outcome") == "insufficient_qty"), "held_back")
        .when(status.isNull(), "not_sent")
        .when(status.isin("rejected", "filled"), status)
        .when(~status.isin(FINAL_STATUSES), "open")
        .when(F.col("filled_qty") > 0, "partial")
        .otherwise("unfilled")
    )
    audit = (
        planned_orders.join(broker_summary, order_key, "full")
        .select("*", "standing.*")
        .select(
            *order_key,
            F.col("outcome").alias("plan_outcome"),
            F.col("planned.qty").alias("planned_qty"),
            F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
            F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"),
            "id",
            "status",
            "qty",
            "filled_qty",
            verdict.alias("verdict"),
            F.when(
                status.isNotNull(), F.col("planned") == F.struct(*compare_columns)
            ).alias("as_planned"),
        )
    )
    audit_dir = f"{output_dir}/submission_audit/as_of={as_of}"
    audit.write.mode("overwrite").parquet(audit_dir)
    return spark.read.schema(audit.schema).parquet(audit_dir)


def run_trading_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_time: datetime = RUN_TIME,
    settings: Settings = Settings(),
    stop_after: str | None = None,
    changes_only: bool = False,
) -> list[str]:
    """Run the day's pending stages in order, through ``stop_after``, and return their names.

    Completed stages are recorded in ``workflow_progress``, so a restart with the same ``run_time``
    resumes at the first incomplete stage. An interrupted stage is safe to rerun.

    The first stage is ``daily_order_intake``. Later stages read only the open orders, the past week
    and the month's order keys from its ``order_history``, so their cost does not grow with the
    history. The export writes the full history, or only the intake's changes with ``changes_only``.
    """
    as_of = get_trading_date(run_time)
    history_dir = f"{output_dir}/order_history"
    capture_snapshot = partial(
        snapshot_capture, run_time=run_time, history_dir=history_dir
    )
    export_all = partial(export_orders_csv, as_of=as_of, history_dir=history_dir)

    def ingest_orders(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
        return daily_order_intake(
            spark, f"{data_dir}/broker_orders.parquet", output_dir, run_time
        )

    stages = {
        "orders": ingest_orders,
        "pre_snapshot": partial(capture_snapshot, label="pre"),
        "rebalance": partial(
            rebalance_run, run_time=run_time, settings=settings, history_dir=history_dir
        ),
        "post_snapshot": partial(capture_snapshot, label="post"),
        "report": partial(
            account_report,
            as_of=as_of,
            report_time=run_time.astimezone(MARKET_ZONE).time(),
            settings=settings,
            snapshot_log_dir=f"{output_dir}/snapshot_log",
            history_dir=history_dir,
        ),
        "export": (
            partial(export_order_changes, run_time=run_time)
            if changes_only
            else export_all
        ),
    }
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"stop_after must be one of {', '.join(stages)}, not {stop_after!r}"
        )

    launch_partition = (
        f"launch={run_time.astimezone(timezone.utc):{RUN_TIMESTAMP_FORMAT}}"
    )
    executed_stages = []
    for name, run_stage in stages.items():
        progress_dir = f"{output_dir}/workflow_progress/{launch_partition}/stage={name}"
        if not find_paths(spark, f"{progress_dir}/_SUCCESS"):
            run_stage(spark, data_dir, output_dir)
            marker = spark.range(1, numPartitions=1).select(
                F.lit(run_time).alias("run_time")
            )
            marker.write.mode("overwrite").json(progress_dir)
            executed_stages.append(name)
        if name == stop_after:
            break
    return executed_stages


def daily_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    settings: Settings = Settings(),
    changes_only: bool = False,
) -> DataFrame:
    """Run all trading-day stages and return a per-account summary of their outputs.

    The report reads ``snapshot_log`` in ``output_dir``; use ``append_snapshot_log`` to backfill
    earlier history. An account whose rebalance fails or is skipped still goes through the other
    stages. See ``run_trading_day`` for restart behavior and ``changes_only``.
    """
    output_dir = output_dir or new_output_dir(spark, "daily_workflow")
    run_trading_day(
        spark, data_dir, output_dir, run_time, settings, changes_only=changes_only
    )

    as_of = get_trading_date(run_time)
    launch_partition = (
        f"launch={run_time.astimezone(timezone.utc):{RUN_TIMESTAMP_FORMAT}}"
    )
    outcomes = spark.read.schema(RUN_OUTCOMES_SCHEMA).parquet(
        f"{output_dir}/run_outcomes/et_run_date={as_of}/mode=live/{launch_partition}/attempt=1"
    )
    snapshot_summary = summarize_snapshot_log(spark, f"{output_dir}/snapshot_log")
    queued_orders = spark.read.schema(ORDERS_TO_SUBMIT_SCHEMA).json(
        f"{output_dir}/orders_to_submit"
    )
    report_metrics = spark.read.schema(
        "account_id bigint, trading_days bigint"
    ).parquet(f"{output_dir}/report_figures/report_date={as_of}")
    changes_subdir = f"order_changes/{get_run_partition_dir(run_time)}"
    export_subdir = f"order_exports/report_date={as_of}"
    exported_orders = read_export(
        spark, f"{output_dir}/{changes_subdir if changes_only else export_subdir}"
    )

    queued_today = queued_orders.filter(F.col("et_run_date") == as_of)
    log_counts = snapshot_summary.groupBy("account_id").agg(
        F.sum("n_entries").alias("n_log_entries")
    )
    queued_counts = queued_today.groupBy("account_id").agg(
        F.count("*").alias("n_submit")
    )
    export_counts = exported_orders.groupBy("account_id").agg(
        F.count("*").alias("n_exported")
    )
    return (
        outcomes.select("account_id", "outcome")
        .join(log_counts, "account_id", "left")
        .join(queued_counts, "account_id", "left")
        .join(report_metrics, "account_id", "left")
        .join(export_counts, "account_id", "left")
        .fillna(0, ["n_log_entries", "n_submit", "n_exported"])
    )
