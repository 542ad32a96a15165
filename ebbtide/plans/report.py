"""Account reporting jobs: current and historical metrics, display rows and Markdown documents."""

import math
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import (
    DASH,
    is_finite,
    format_display_number,
    format_utc_timestamp,
)
from ebbtide.operators.exposure import break_down_holdings, summarize_exposure
from ebbtide.operators.performance import (
    compute_account_metrics,
    get_daily_equity,
    append_current_equity,
    compute_history_metrics,
    daily_reading_agg,
    summarize_snapshot_log,
    with_drawdown,
    with_equity_metrics,
)
from ebbtide.operators.portfolio import resolve_account_holdings
from ebbtide.settings import AS_OF, MARKET_ZONE, RUN_TIME, Settings
from ebbtide.sources.broker import recent_orders, parse_positions
from ebbtide.sources.landing import scan_snapshot_log
from ebbtide.sources.schemas import (
    ACCOUNTS_SCHEMA,
    BROKER_POSITIONS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    UNIVERSE_SCHEMA,
    WEIGHTS_SCHEMA,
)
from ebbtide.sources.storage import ensure_checkpoint_dir, new_output_dir

# Cutoff time (New York) for the recent orders included in a report.
REPORT_TIME = RUN_TIME.astimezone(MARKET_ZONE).time()

# File creation dominates the write cost, so tasks are sized by document count.
DOCUMENTS_PER_TASK = 2_000

# Placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Metrics returned by every report type.
MAIN_METRICS = [
    "total_return_pct",
    "trading_days",
    "calendar_days",
    "annual_return_pct",
    "high_water",
    "max_drawdown_pct",
    "calmar",
    "annual_sharpe",
    "sortino",
    "win_rate_pct",
    "profit_factor",
    "expectancy",
    "max_win_streak",
    "max_loss_streak",
    "current_streak",
]

# Arguments to format_display_number for each metric that is not a plain count.
MONEY_FORMAT = {"decimals": 2, "currency": "$", "grouped": True}
PNL_FORMAT = {**MONEY_FORMAT, "signed": True}
NUMBER_FORMATS = {
    "equity": MONEY_FORMAT,
    "starting_capital": MONEY_FORMAT,
    "high_water": MONEY_FORMAT,
    "total_pnl": PNL_FORMAT,
    "total_return_pct": {"decimals": 2, "unit": "%", "signed": True},
    "annual_return_pct": {"decimals": 2, "unit": "%", "signed": True},
    "daily_sharpe": {"decimals": 4},
    "annual_sharpe": {"decimals": 4},
    "sortino": {"decimals": 4},
    "calmar": {"decimals": 2},
    "max_drawdown_pct": {"decimals": 2, "unit": "%"},
    "win_rate_pct": {"decimals": 1, "unit": "%"},
    "profit_factor": {"decimals": 2},
    "expectancy": PNL_FORMAT,
    "avg_win": PNL_FORMAT,
    "avg_loss": PNL_FORMAT,
    "largest_win": PNL_FORMAT,
    "largest_loss": PNL_FORMAT,
    "win_loss_ratio": {"decimals": 2},
}

# Headline metrics, grouped by report section.
HEADLINE_METRICS = {
    "account": ["equity", "high_water", "total_return_pct", "annual_return_pct"],
    "risk": ["annual_sharpe", "sortino", "calmar", "max_drawdown_pct"],
    "trades": ["win_rate_pct", "profit_factor", "expectancy"],
    "streaks": ["current_streak"],
}

# Metric tables in a report document, as {section title: {metric: label}}.
DOCUMENT_SECTIONS = {
    "Account": {
        "equity": "Equity",
        "starting_capital": "Starting capital",
        "high_water": "High-water mark",
        "total_pnl": "Profit to date",
        "total_return_pct": "Return to date",
        "annual_return_pct": "Return per year",
        "position_text": "Position",
    },
    "Risk": {
        "daily_sharpe": "Sharpe ratio, daily",
        "annual_sharpe": "Sharpe ratio, annual",
        "sortino": "Sortino ratio",
        "calmar": "Calmar ratio",
        "max_drawdown_pct": "Worst drawdown",
    },
    "Trading days": {
        "trading_days": "Days with a reading",
        "calendar_days": "Calendar days",
        "win_rate_pct": "Winning days",
        "profit_factor": "Profit factor",
        "expectancy": "Average day",
        "avg_win": "Average win",
        "avg_loss": "Average loss",
        "largest_win": "Best day",
        "largest_loss": "Worst day",
        "win_loss_ratio": "Average win to average loss",
    },
    "Streaks": {
        "max_win_streak": "Longest run of wins",
        "max_loss_streak": "Longest run of losses",
        "current_streak": "Current run",
    },
}
HOLDINGS_HEADER = (
    "## Holdings\n\n"
    "| Symbol | Weight | Side | Shares | Entry price | Value | Open profit |\n"
    "|---|--:|---|--:|--:|--:|--:|"
)
ORDERS_HEADER = (
    "## Recent orders\n\n"
    "| Created (UTC) | Symbol | Side | Filled | Ordered | Status | Fill price |\n"
    "|---|---|---|--:|--:|---|--:|"
)


def account_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    report_time: time = REPORT_TIME,
    snapshot_log_dir: str | None = None,
    history_dir: str | None = None,
    backdated: bool = False,
) -> DataFrame:
    """Write each account's report for ``as_of`` and return its main metrics.

    History is read from the JSON log in ``snapshot_log_dir`` if set, otherwise from the snapshots
    table. Each table below is written to ``<output_dir>/<table>/report_date=<date>``, so a rerun
    overwrites only its own date partition. See ``load_orders`` for ``history_dir``.

    - ``report_equity``: equity, high-water mark and drawdown by date
    - ``report_holdings``: target weights and current positions
    - ``report_orders``: the latest orders of the past week
    - ``report_figures``: all metrics, for accounts with equity history and a known current equity

    A ``backdated`` report ignores snapshots after ``as_of`` and uses the latest remaining daily
    value as current equity. Positions and order statuses always reflect the current state.
    """
    output_dir = output_dir or new_output_dir(spark, "account_report")
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )
    if snapshot_log_dir:
        daily_equity = summarize_snapshot_log(spark, snapshot_log_dir).dropna(
            subset="equity"
        )
    else:
        snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
            f"{data_dir}/snapshots.parquet"
        )
        daily_equity = get_daily_equity(snapshots)
    if backdated:
        daily_equity = daily_equity.filter(F.col("et_date") <= as_of)
        latest = daily_equity.groupBy("account_id").agg(
            F.max_by("equity", "et_date").alias("equity")
        )
        accounts = accounts.drop("equity").join(latest, "account_id", "left")
    positions = parse_positions(positions)

    equity_curve = append_current_equity(daily_equity, accounts, as_of)
    series = with_drawdown(equity_curve, settings.starting_capital)
    series_dir = f"{output_dir}/report_equity/report_date={as_of}"
    series.write.mode("overwrite").parquet(series_dir)

    holdings = break_down_holdings(
        resolve_account_holdings(accounts, universe, weights), positions
    )
    holdings.write.mode("overwrite").parquet(
        f"{output_dir}/report_holdings/report_date={as_of}"
    )

    cutoff = datetime.combine(as_of, report_time, MARKET_ZONE)
    orders = recent_orders(spark, data_dir, cutoff, history_dir)
    orders.write.mode("overwrite").parquet(
        f"{output_dir}/report_orders/report_date={as_of}"
    )

    # Read daily equity back from the stored series to avoid a second scan of the log.
    daily_equity = (
        spark.read.schema(equity_curve.schema)
        .parquet(series_dir)
        .filter(~F.col("is_current"))
    )
    metrics = compute_account_metrics(daily_equity, accounts, settings).join(
        summarize_exposure(accounts, positions), "account_id"
    )
    metrics_dir = f"{output_dir}/report_figures/report_date={as_of}"
    metrics.write.mode("overwrite").parquet(metrics_dir)

    stored = spark.read.schema(metrics.schema).parquet(metrics_dir)
    return stored.select(
        "account_id", "equity", "total_pnl", *MAIN_METRICS, "position_text"
    )


def full_history_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Report each account's full history from archived JSON logs followed by the snapshots table.

    Archives are read from the ``landing_files`` table, or from ``account_id=<id>`` directories in
    ``archive_dir``. Entries are ordered oldest file first and deduplicated to one per account and
    day. Outputs go to ``full_history/report_date=<date>``: metrics in ``figures``, the ``equity``
    and drawdown series, and the ``scan_snapshot_log`` outputs, such as the list of corrupt files.
    """
    output_dir = output_dir or new_output_dir(spark, "full_history_report")
    report_dir = f"{output_dir}/full_history/report_date={as_of}"
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    scan_snapshot_log(spark, archive_dir or data_dir, report_dir)
    archived = spark.read.parquet(f"{report_dir}/archived_snapshots")

    is_archived = F.col("seq").isNull()
    log_order = F.struct(
        ~is_archived, "file_date", "path", "file_id", "entry_no", "seq"
    )
    ensure_checkpoint_dir(spark)
    daily_equity = (
        archived.unionByName(snapshots, allowMissingColumns=True)
        .dropna(subset=["account_id", "et_date"])
        .filter(is_finite("account.equity"))
        .groupBy("account_id", "et_date")
        .agg(
            daily_reading_agg("account.equity", log_order).alias("equity"),
            daily_reading_agg(is_archived, log_order).alias("is_archived"),
        )
        .checkpoint()
    )

    series = with_drawdown(
        append_current_equity(daily_equity, accounts, as_of), settings.starting_capital
    )
    series.write.mode("overwrite").parquet(f"{report_dir}/equity")

    archived_counts = daily_equity.groupBy("account_id").agg(
        F.count_if("is_archived").alias("n_archived")
    )
    metrics = compute_account_metrics(daily_equity, accounts, settings).join(
        archived_counts, "account_id"
    )
    metrics.write.mode("overwrite").parquet(f"{report_dir}/figures")

    stored = spark.read.schema(metrics.schema).parquet(f"{report_dir}/figures")
    return stored.select(
        "account_id", "first_date", "n_archived", "equity", *MAIN_METRICS
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date.min,
    last_date: date = date.max,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backfill each account's daily point-in-time metrics for a date range, by default all dates.

    Each day's equity is used as the current equity. Metrics include all earlier history, even from
    before the range, and never look ahead. All days are computed in one pass of running totals and
    written to ``report_history`` by date. Partitions outside the range are left unchanged.
    """
    output_dir = output_dir or new_output_dir(spark, "report_backfill")
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )

    in_range = F.col("et_date").between(str(first_date), str(last_date))
    daily_equity = get_daily_equity(
        snapshots.filter(F.col("et_date") <= str(last_date))
    )
    metrics = (
        with_equity_metrics(
            compute_history_metrics(daily_equity, settings, running=True), settings
        )
        .filter(in_range)
        .select("account_id", "et_date", "equity", *MAIN_METRICS)
    )
    (
        metrics.hint("rebalance", "et_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("et_date")
        .parquet(f"{output_dir}/report_history")
    )
    stored = spark.read.schema(metrics.schema).parquet(f"{output_dir}/report_history")
    return stored.filter(in_range).select(metrics.columns)


def _format_metric(name: str, settings: Settings) -> Column:
    """Format a ``compute_account_metrics`` column for display. Null means insufficient history."""
    metric = F.col(name)
    if name == "current_streak":
        return (
            F.when(metric > 0, F.format_string("%d win(s)", metric))
            .when(metric < 0, F.format_string("%d loss(es)", -metric))
            .otherwise(DASH)
        )
    if name in NUMBER_FORMATS:
        placeholder = F.lit(f"N/A (need >={settings.min_history_days} days)")
        return F.coalesce(
            format_display_number(metric, **NUMBER_FORMATS[name]), placeholder
        )
    return metric


def report_table(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the twelve headline metrics as display text, one row per account and metric."""
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )

    metric_structs = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(metric).alias("metric"),
            _format_metric(metric, settings).alias("value_text"),
        )
        for section, metric_names in HEADLINE_METRICS.items()
        for metric in metric_names
    ]
    metrics = compute_account_metrics(get_daily_equity(snapshots), accounts, settings)
    return metrics.select("account_id", F.inline(F.array(*metric_structs)))


def _escape_markdown_cell(col_name: str) -> Column:
    """Escape text from account settings or the broker for use in a Markdown table cell."""
    return F.regexp_replace(F.translate(col_name, "\r\n", "  "), r"[|\\<]", r"\\$0")


def _format_markdown_row(*cells: Column) -> Column:
    """Format cells as a Markdown table row, rendering nulls as dashes."""
    return F.format_string("| %s |", F.array_join(F.array(*cells), " | ", DASH))


def _write_documents(parts: DataFrame, documents_dir: str) -> DataFrame:
    """Write each account's ``text`` to one file in order, and return its ``path`` and ``n_lines``.

    Listing and rereading all the files would take longer than writing them, so line counts come
    from ``parts``. A task uses the same file name in every account partition it writes, so only
    one partition directory per task is listed to resolve the paths.
    """
    spark = parts.sparkSession
    ensure_checkpoint_dir(spark)
    parts = parts.checkpoint()
    n_lines = F.sum(F.regexp_count("text", F.lit("\n")) + 1).alias("n_lines")
    documents = parts.groupBy("account_id").agg(n_lines).checkpoint()

    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * max(
        1, math.ceil(documents.count() / DOCUMENTS_PER_TASK / n_cores)
    )
    task_id = F.pmod(F.xxhash64("account_id"), F.lit(n_tasks)).cast("int").alias("task")
    (
        parts.repartitionById(n_tasks, task_id)
        .sortWithinPartitions("account_id", "part", "symbol")
        .select("account_id", "text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", 0)
        # Stop Hadoop from creating a checksum file per document on local or mounted disks.
        .option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .option("fs.file.impl.disable.cache", "true")
        .partitionBy("account_id")
        .text(documents_dir)
    )

    partition_dir = F.concat(
        F.lit("account_id="),
        F.coalesce(F.col("account_id").cast("string"), F.lit(NULL_PARTITION)),
    )
    sample_dirs = (
        documents.groupBy(task_id).agg(F.min(partition_dir).alias("folder")).collect()
    )
    if not sample_dirs:
        return documents.select("account_id", F.lit("").alias("path"), "n_lines")
    task_files = (
        spark.read.schema("value string, account_id bigint")
        .option("basePath", documents_dir)
        .text([f"{documents_dir}/{row.folder}" for row in sample_dirs])
        .select(
            task_id,
            F.regexp_replace("_metadata.file_path", "/[^/]*/[^/]*$", "").alias(
                "parent"
            ),
            F.col("_metadata.file_name").alias("name"),
        )
        .distinct()
    )
    path = F.concat_ws("/", "parent", partition_dir, "name").alias("path")
    return (
        documents.select("*", task_id)
        .join(F.broadcast(task_files), "task")
        .select("account_id", path, "n_lines")
    )


def report_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    report_time: time = REPORT_TIME,
) -> DataFrame:
    """Write each account's report for ``as_of`` in Markdown: metrics, holdings and recent orders.

    Writes one text file per account under ``report_documents/report_date=<date>/account_id=<id>``
    and returns a row with its ``path``. Lines are sorted and streamed to the file, so a document
    can have any number of holdings. Accounts without metrics get a placeholder message instead.
    """
    output_dir = output_dir or new_output_dir(spark, "report_documents")
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    positions = spark.read.schema(BROKER_POSITIONS_SCHEMA).parquet(
        f"{data_dir}/broker_positions.parquet"
    )
    positions = parse_positions(positions)

    template = "\n\n".join(
        f"## {title}\n\n| Metric | Value |\n|---|--:|"
        + "".join(f"\n| {label} | %s |" for label in labels.values())
        for title, labels in DOCUMENT_SECTIONS.items()
    )
    names = [name for labels in DOCUMENT_SECTIONS.values() for name in labels]
    metric_tables = F.format_string(
        template, *[_format_metric(name, settings) for name in names]
    )
    metrics = (
        compute_account_metrics(get_daily_equity(snapshots), accounts, settings)
        .join(summarize_exposure(accounts, positions), "account_id")
        .withColumn("starting_capital", F.lit(settings.starting_capital))
        .withColumn("position_text", _escape_markdown_cell("position_text"))
        .select("account_id", metric_tables.alias("figures"))
    )

    order_line = _format_markdown_row(
        format_utc_timestamp("created_at"),
        _escape_markdown_cell("symbol"),
        F.upper(_escape_markdown_cell("side")),
        F.col("filled_qty").cast("string"),
        F.col("qty").cast("string"),
        _escape_markdown_cell("status"),
        format_display_number(F.col("filled_avg_price"), **MONEY_FORMAT),
    )
    cutoff = datetime.combine(as_of, report_time, MARKET_ZONE)
    orders = (
        recent_orders(spark, data_dir, cutoff)
        .withColumn("line", order_line)
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "line"))).alias("rows"))
        .select(
            "account_id",
            F.concat_ws("\n", F.lit(ORDERS_HEADER), "rows.line").alias("orders"),
        )
    )

    holding_line = _format_markdown_row(
        _escape_markdown_cell("symbol"),
        format_display_number(F.col("weight") * 100, 1, unit="%"),
        _escape_markdown_cell("side"),
        F.col("qty").cast("string"),
        format_display_number(F.col("avg_entry_price"), **MONEY_FORMAT),
        format_display_number(F.col("market_value"), **MONEY_FORMAT),
        format_display_number(F.col("unrealized_pl"), **PNL_FORMAT),
    )
    holdings = break_down_holdings(
        resolve_account_holdings(accounts, universe, weights), positions
    )
    holding_lines = holdings.select(
        "account_id", F.lit(1).alias("part"), "symbol", holding_line.alias("text")
    )

    title = F.format_string(f"# Account %d on {as_of}", "account_id")
    no_metrics = F.lit("No figures yet: they need a snapshot and the current equity.")
    no_orders = F.lit("## Recent orders\n\nNone in the past week.")
    header = F.concat_ws(
        "\n\n", title, F.coalesce("figures", no_metrics), F.lit(HOLDINGS_HEADER)
    )
    footer = F.concat(F.lit("\n"), F.coalesce("orders", no_orders))
    header_and_footer = F.create_map(F.lit(0), header, F.lit(2), footer)
    parts = (
        accounts.join(metrics, "account_id", "left")
        .join(orders, "account_id", "left")
        .select("account_id", F.explode(header_and_footer).alias("part", "text"))
        .unionByName(
            holding_lines.join(accounts, "account_id", "semi"), allowMissingColumns=True
        )
    )
    documents = _write_documents(
        parts, f"{output_dir}/report_documents/report_date={as_of}"
    )
    return documents.select(
        "account_id", F.lit(as_of).alias("report_date"), "path", "n_lines"
    )
