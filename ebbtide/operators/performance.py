"""Live account performance metrics, computed from the snapshot log.

The log is first aggregated to one equity value per account and day, with map-side partial
aggregation. This limits skew from high-volume accounts to one row per calendar day, and all
downstream windows and aggregations reuse the same partitioning by account.
"""

import math
from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import is_finite
from ebbtide.functions.skew import MAX_SALT_BUCKETS
from ebbtide.settings import AS_OF, EPSILON, Settings
from ebbtide.sources.logs import SNAPSHOT_LOG_SCHEMA
from ebbtide.sources.schemas import ACCOUNTS_SCHEMA, SNAPSHOTS_SCHEMA
from ebbtide.sources.storage import ensure_checkpoint_dir, find_paths

DAYS_PER_YEAR = 365.25


def daily_reading_agg(value: Column | str, log_order: Column) -> Column:
    """Aggregate to the value of a day's last ``post`` snapshot, or its first snapshot if none."""
    post_order = F.when(F.col("label") == "post", log_order)
    return F.coalesce(F.max_by(value, post_order), F.min_by(value, log_order))


def get_daily_equity(snapshots: DataFrame) -> DataFrame:
    """Return the last ``post`` snapshot per account and day, falling back to the first snapshot.

    Snapshots are ordered by log sequence, not timestamp. Those without a finite equity are ignored.
    This is a plain aggregation, so it supports both batch and streaming DataFrames.
    """
    agg_exprs = [
        daily_reading_agg(name, F.col("seq")).alias(name)
        for name in ("seq", "label", "equity")
    ]
    return (
        snapshots.withColumn("equity", F.col("account.equity"))
        .filter(is_finite("equity"))
        .groupBy("account_id", "et_date")
        .agg(*agg_exprs)
    )


def summarize_snapshot_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Summarize a JSON log into ``n_entries`` and a nullable ``equity`` per account and date.

    The summary is cached as Parquet next to the log. The log is append-only, so a date partition
    is reprocessed only if its file count has changed.
    """
    summary_dir = f"{log_dir}_days"
    file_counts = Counter(
        path.split("/")[-2] for path in find_paths(spark, f"{log_dir}/*=*/part-*")
    )
    cached = {
        tuple(path.split("/")[-2:])
        for path in find_paths(spark, f"{summary_dir}/*=*/*=*")
    }
    changed = {
        day: n for day, n in file_counts.items() if (day, f"n_files={n}") not in cached
    }
    if changed:
        # Order each capture after all earlier imports and before any later ones.
        position = F.when(F.col("capture_id").isNull(), F.col("seq")).otherwise(
            F.col("after_seq")
        )
        log_order = F.struct(position, F.col("capture_id").isNotNull(), "seq")
        equity_agg = daily_reading_agg(
            "account.equity", F.when(is_finite("account.equity"), log_order)
        )
        file_count_map = F.map_from_arrays(
            F.lit(list(changed)), F.lit(list(changed.values()))
        )
        (
            spark.read.schema(SNAPSHOT_LOG_SCHEMA)
            .option("basePath", log_dir)
            .json([f"{log_dir}/{day}" for day in changed], mode="FAILFAST")
            .groupBy("account_id", "et_date")
            .agg(F.count("*").alias("n_entries"), equity_agg.alias("equity"))
            .withColumn(
                "n_files", file_count_map[F.concat(F.lit("et_date="), "et_date")]
            )
            .hint("rebalance", "et_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("et_date", "n_files")
            .parquet(summary_dir)
        )

    current_paths = [
        f"{summary_dir}/{day}/n_files={n}" for day, n in file_counts.items()
    ]
    reader = spark.read.schema(
        "account_id bigint, n_entries bigint, equity double, et_date date"
    )
    summary = (
        reader.option("basePath", summary_dir).parquet(*current_paths)
        if current_paths
        else reader.parquet()
    )
    return summary.drop("n_files")


def with_pnl_and_returns(equity_history: DataFrame) -> DataFrame:
    """Add P&L and log return since the account's previous observation, regardless of date gaps.

    The log return is null unless both equity values are positive.
    """
    date_window = Window.partitionBy("account_id").orderBy("et_date")
    equity = F.col("equity")
    prev_equity = F.lag("equity").over(date_window)
    return equity_history.withColumns(
        {
            "prev_date": F.lag("et_date").over(date_window),
            "pnl": equity - prev_equity,
            "log_return": F.when(
                (equity > 0) & (prev_equity > 0), F.log(equity / prev_equity)
            ),
        }
    )


def with_drawdown(equity_history: DataFrame, starting_capital: float) -> DataFrame:
    """Add the high-water mark, floored at the starting capital, and the percentage drawdown."""
    cumulative_window = (
        Window.partitionBy("account_id")
        .orderBy("et_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    high_water = F.greatest(
        F.max("equity").over(cumulative_window), F.lit(starting_capital)
    )
    return equity_history.withColumn("high_water", high_water).withColumn(
        "drawdown_pct", (F.col("equity") / F.col("high_water") - 1) * 100
    )


def append_current_equity(
    equity_history: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Append current equity, dated ``as_of``, for accounts with no row on or after that date."""
    logged = equity_history.select(
        "account_id", "et_date", "equity", F.lit(False).alias("is_current")
    )
    current = accounts.filter(is_finite("equity")).select(
        "account_id",
        F.lit(as_of).alias("et_date"),
        "equity",
        F.lit(True).alias("is_current"),
    )
    n_since_as_of = F.count_if(F.col("et_date") >= as_of).over(
        Window.partitionBy("account_id")
    )
    return (
        logged.unionByName(current)
        .withColumn("is_needed", ~F.col("is_current") | (n_since_as_of == 1))
        .filter(F.col("is_needed"))
        .drop("is_needed")
    )


def _gain_loss_ratio(gain: Column, loss: Column) -> Column:
    """Return ``gain / abs(loss)``: infinity for gains without losses, and 0 for neither."""
    return (
        F.when(F.abs(loss) > EPSILON, F.coalesce(gain, F.lit(0.0)) / F.abs(loss))
        .when(gain > 0, math.inf)
        .otherwise(0.0)
    )


def _with_streaks(equity_history: DataFrame) -> DataFrame:
    """Add ``streak``: the signed count of consecutive days with the same P&L sign."""
    date_window = Window.partitionBy("account_id").orderBy("et_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    pnl = F.col("pnl")
    sign = F.col("sign")
    day = F.col("day")
    return (
        equity_history.withColumn(
            "sign", F.when(pnl > 0, 1).when(pnl < 0, -1).otherwise(0)
        )
        .withColumn("day", F.row_number().over(date_window).cast("bigint"))
        .withColumn(
            "streak_start", F.when(~sign.eqNullSafe(F.lag(sign).over(date_window)), day)
        )
        .withColumn(
            "streak", sign * (day - F.max("streak_start").over(cumulative_window) + 1)
        )
    )


def compute_history_metrics(
    equity_history: DataFrame, settings: Settings, running: bool = False
) -> DataFrame:
    """Return one row per account with all metrics that depend only on its equity history.

    With ``running``, return one row per observation instead, with cumulative metrics as of that
    date. Metrics are computed together so that the full report needs a single pass. Spark prunes
    the columns that a caller does not select.
    """
    daily_metrics = _with_streaks(
        with_drawdown(with_pnl_and_returns(equity_history), settings.starting_capital)
    )
    pnl = F.col("pnl")
    log_return = F.col("log_return")
    win = F.when(pnl > 0, pnl)
    loss = F.when(pnl < 0, pnl)
    agg_exprs = {
        "trading_days": F.count("*"),
        "first_date": F.min("et_date"),
        "last_date": F.max("et_date"),
        "n_returns": F.count(log_return),
        "mean_return": F.avg(log_return),
        "deviation": F.stddev_samp(log_return),
        # Downside deviation is measured around the mean of the negative returns, not around zero.
        "downside": F.stddev_samp(F.when(log_return < 0, log_return)),
        "high_water": F.max("high_water"),
        "max_drawdown_pct": F.min("drawdown_pct"),
        "n_days": F.count(pnl),
        "n_wins": F.count(win),
        "won": F.sum(win),
        "lost": F.sum(loss),
        "avg_win": F.avg(win),
        "avg_loss": F.avg(loss),
        "largest_win": F.max(pnl),
        "largest_loss": F.min(pnl),
        "expectancy": F.avg(pnl),
        # The first observation has a streak of 0, so neither maximum can be negative.
        "max_win_streak": F.max("streak"),
        "max_loss_streak": F.max(-F.col("streak")),
        "current_streak": F.max_by("streak", "et_date"),
    }
    if running:
        date_window = Window.partitionBy("account_id").orderBy("et_date")
        cumulative_window = date_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        aggregated = daily_metrics.withColumns(
            {name: expr.over(cumulative_window) for name, expr in agg_exprs.items()}
        )
    else:
        aggregated = daily_metrics.groupBy("account_id").agg(
            *[agg_exprs[name].alias(name) for name in agg_exprs]
        )

    span_days = F.datediff("last_date", "first_date")
    has_min_history = (span_days >= settings.min_history_days) & (
        F.col("n_returns") >= 2
    )
    annualization_factor = math.sqrt(settings.periods_per_year)
    sharpe, sortino = (
        F.when(
            F.col(risk_col) > EPSILON, F.col("mean_return") / F.col(risk_col)
        ).otherwise(0.0)
        for risk_col in ("deviation", "downside")
    )
    zero_fill_cols = [
        "avg_win",
        "avg_loss",
        "largest_win",
        "largest_loss",
        "expectancy",
    ]
    return aggregated.withColumns(
        {
            "calendar_days": F.greatest(span_days, F.lit(1)).cast("bigint"),
            "daily_sharpe": F.when(has_min_history, sharpe),
            "annual_sharpe": F.when(has_min_history, sharpe * annualization_factor),
            "sortino": F.when(has_min_history, sortino * annualization_factor),
            "win_rate_pct": 100 * F.col("n_wins") / F.greatest("n_days", F.lit(1)),
            "profit_factor": _gain_loss_ratio(F.col("won"), F.col("lost")),
            "win_loss_ratio": _gain_loss_ratio(F.col("avg_win"), F.col("avg_loss")),
            **{name: F.coalesce(name, F.lit(0.0)) for name in zero_fill_cols},
        }
    ).drop("last_date", "mean_return", "deviation", "downside", "n_wins", "won", "lost")


def with_equity_metrics(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Extend ``compute_history_metrics`` output with metrics that need the current ``equity``.

    Current equity affects returns and the high-water mark, but not the maximum drawdown.
    """
    equity = F.col("equity")
    calendar_days = F.col("calendar_days")
    growth = equity / settings.starting_capital
    annual_return = F.when(
        (calendar_days >= settings.min_history_days) & (equity >= 0),
        (F.pow(growth, DAYS_PER_YEAR / calendar_days) - 1) * 100,
    )
    drawdown = F.col("max_drawdown_pct")
    return metrics.withColumns(
        {
            "total_pnl": equity - settings.starting_capital,
            "total_return_pct": (growth - 1) * 100,
            "annual_return_pct": annual_return,
            "high_water": F.greatest("high_water", equity),
            "calmar": F.when(drawdown < -EPSILON, annual_return / F.abs(drawdown)),
        }
    )


def compute_account_metrics(
    equity_history: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute all metrics for accounts with an equity history and a finite current equity."""
    current_equity = accounts.filter(is_finite("equity")).select("account_id", "equity")
    metrics = compute_history_metrics(equity_history, settings).join(
        current_equity, "account_id"
    )
    return with_equity_metrics(metrics, settings)


def daily_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot log to one equity value per account and day. Gaps are not filled."""
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    return get_daily_equity(snapshots)


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's P&L and log return between consecutive equity observations."""
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    return (
        with_pnl_and_returns(get_daily_equity(snapshots))
        .filter(F.col("prev_date").isNotNull())
        .select("account_id", "et_date", "prev_date", "equity", "pnl", "log_return")
    )


def drawdown_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each account's daily equity, high-water mark and drawdown, extended to ``as_of``."""
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    equity_history = append_current_equity(get_daily_equity(snapshots), accounts, as_of)
    return with_drawdown(equity_history, settings.starting_capital)


def return_summary(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute each account's return on starting capital, annualized if it has enough history."""
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    return compute_account_metrics(
        get_daily_equity(snapshots), accounts, settings
    ).select(
        "account_id",
        "equity",
        "total_pnl",
        "total_return_pct",
        "trading_days",
        "calendar_days",
        "annual_return_pct",
    )


def drawdown_summary(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each account's high-water mark, maximum drawdown and Calmar ratio."""
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    return compute_account_metrics(
        get_daily_equity(snapshots), accounts, settings
    ).select("account_id", "high_water", "max_drawdown_pct", "calmar")


def risk_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return Sharpe and Sortino ratios per account (zero risk-free rate; null on short history)."""
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    return compute_history_metrics(get_daily_equity(snapshots), settings).select(
        "account_id", "n_returns", "daily_sharpe", "annual_sharpe", "sortino"
    )


def pnl_stats(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each account's win rate, average and largest win/loss, expectancy and profit factor.

    The largest win and loss are the maximum and minimum daily P&L, so the largest win can be
    negative and the largest loss positive.
    """
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    return compute_history_metrics(get_daily_equity(snapshots), settings).select(
        "account_id",
        "n_days",
        "win_rate_pct",
        "avg_win",
        "avg_loss",
        "largest_win",
        "largest_loss",
        "expectancy",
        "profit_factor",
        "win_loss_ratio",
    )


def pnl_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each account's longest win/loss streaks and current streak. Zero P&L ends a streak."""
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    return compute_history_metrics(get_daily_equity(snapshots), settings).select(
        "account_id", "max_win_streak", "max_loss_streak", "current_streak"
    )


def drawdown_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the depth, duration and recovery date of each account's drawdown episodes."""
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    drawdowns = with_drawdown(get_daily_equity(snapshots), settings.starting_capital)

    # Gaps and islands: the running count of rows at the high-water mark identifies an episode.
    date_window = Window.partitionBy("account_id").orderBy("et_date")
    in_drawdown = F.col("equity") < F.col("high_water")
    return (
        drawdowns.withColumn("episode", F.count_if(~in_drawdown).over(date_window))
        .withColumn("next_date", F.lead("et_date").over(date_window))
        .filter(in_drawdown)
        .groupBy("account_id", "episode")
        .agg(
            F.min("et_date").alias("start_date"),
            F.min_by("et_date", F.struct("equity", "et_date")).alias("trough_date"),
            F.max_by("next_date", "et_date").alias("recovery_date"),
            F.count("*").alias("n_readings"),
            F.max("high_water").alias("peak"),
            F.min("drawdown_pct").alias("depth_pct"),
        )
        .drop("episode")
    )


def monthly_account_returns(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute each account's return per calendar month and its rank across accounts that month.

    Opening equity is the account's last observation before the month, or the starting capital.
    Ties share a rank and leave a gap, as in SQL ``RANK``.
    """
    ensure_checkpoint_dir(spark)
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )

    month_window = Window.partitionBy("account_id").orderBy("month_start")
    prev_end_equity = F.lag("end_equity", default=settings.starting_capital).over(
        month_window
    )
    start_equity = F.col("start_equity")
    growth = F.col("growth")
    monthly_growth = (
        get_daily_equity(snapshots)
        .groupBy("account_id", F.trunc("et_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.max_by("equity", "et_date").alias("end_equity"),
        )
        .withColumn("start_equity", prev_end_equity)
        .withColumn(
            "growth", F.when(start_equity > 0, F.col("end_equity") / start_equity)
        )
        # Salt the join key to avoid skew: all idle accounts have a growth factor of exactly 1.
        .withColumn("slice", F.pmod(F.xxhash64("account_id"), F.lit(MAX_SALT_BUCKETS)))
        .checkpoint()
    )

    # rank() by month would sort all accounts in one task. Instead, bucket growth into bands of one
    # basis point, then count the accounts in higher bands and those ahead within the same band.
    band = F.floor(F.least(F.greatest(growth, F.lit(-1.0)), F.lit(10.0)) * 10_000)
    counts = (
        monthly_growth.filter(growth.isNotNull())
        .groupBy("month_start", "growth", "slice")
        .agg(F.count("*").alias("n"))
        .withColumn("band", band)
    )
    higher_bands_window = (
        Window.partitionBy("month_start")
        .orderBy(F.desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_offsets = (
        counts.groupBy("month_start", "band")
        .agg(F.sum("n").alias("n_in_band"))
        .withColumn(
            "n_above",
            F.coalesce(F.sum("n_in_band").over(higher_bands_window), F.lit(0)),
        )
    )
    band_window = Window.partitionBy("month_start", "band").orderBy(growth.desc())
    ties_window = band_window.rangeBetween(Window.currentRow, Window.currentRow)
    n_higher = (
        F.col("n_above") + F.sum("n").over(band_window) - F.sum("n").over(ties_window)
    )
    ranks = counts.join(band_offsets, ["month_start", "band"]).withColumn(
        "month_rank", n_higher + 1
    )

    return monthly_growth.join(
        ranks, ["month_start", "growth", "slice"], "left"
    ).select(
        "account_id",
        "month_start",
        "n_readings",
        "start_equity",
        "end_equity",
        ((growth - 1) * 100).alias("return_pct"),
        "month_rank",
    )
