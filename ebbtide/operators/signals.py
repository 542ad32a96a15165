"""Reversal signal generation and edge validation.

The strategy trades against the previous day's move: short after an up day, long otherwise. A
symbol passes the edge gate if it shows mean reversion in both the earlier (in-sample) and the
later (out-of-sample) part of its history.

After the bars are cleaned, all transformations share the same partitioning by symbol, so windows
and aggregations need no additional shuffle.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import is_finite
from ebbtide.functions.statistics import mean_reversion_metrics, trade_metrics
from ebbtide.settings import AS_OF, Settings
from ebbtide.sources.bars import BAR_KEY, load_bars
from ebbtide.sources.storage import ensure_checkpoint_dir, new_output_dir

PRICE_COLUMNS = ("open", "high", "low", "close")

# Target rows sorted per task when writing curves, assuming every symbol has a bar on every day.
CURVE_ROWS_PER_TASK = 3_000_000


def compute_reversal_series(
    bars: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute the log return, reversal signal and trade returns for each bar.

    Lags use the previous bar regardless of date gaps. A zero or null lagged return counts as
    down, so trading starts on the second bar with a long position. Long-only mode holds cash on
    days with a short signal. ``keys`` are the window partition columns that identify a series.
    """
    date_window = Window.partitionBy(*keys).orderBy("et_date")
    close_lag1 = F.lag("close").over(date_window)
    close_lag2 = F.lag("close", 2).over(date_window)
    returns = bars.select(
        *keys,
        "et_date",
        "close",
        F.log(F.col("close") / close_lag1).alias("log_return"),
        F.log(close_lag1 / close_lag2).alias("lag_return"),
    )

    direction = F.when(F.col("lag_return") > 0, 1).otherwise(-1)
    signal = -direction
    long_only_signal = F.greatest(signal, F.lit(0))
    return returns.select(
        "*",
        direction.alias("direction"),
        signal.alias("signal"),
        # Add 0.0 to normalize negative zero.
        (signal * F.col("log_return") + 0.0).alias("trade_log_return"),
        long_only_signal.alias("long_only_signal"),
        (long_only_signal * F.col("log_return") + 0.0).alias("long_only_return"),
    )


def split_by_time(series: DataFrame, in_sample_share: float) -> DataFrame:
    """Flag the earliest fraction of each symbol's rows with a lagged return as ``in_sample``.

    The first two bars have no lagged return and get a null flag. They are retained because the
    second is still a trade, so one aggregation can compute both the edge gate and trade metrics.
    """
    date_window = Window.partitionBy("symbol").orderBy("et_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_in_sample = F.floor(F.count("lag_return").over(full_window) * in_sample_share)
    in_sample = F.count("lag_return").over(running_window) <= n_in_sample
    return series.withColumn(
        "in_sample", F.when(F.col("lag_return").isNotNull(), in_sample)
    )


def aggregate_returns_by_sample(series: DataFrame, in_sample_share: float) -> DataFrame:
    """Count, sum and average returns by symbol, direction and sample: ``in``, ``out``, ``full``."""
    sample_name = F.when(F.col("in_sample"), "in").otherwise("out")
    return (
        split_by_time(series, in_sample_share)
        .filter(F.col("in_sample").isNotNull())
        .withColumn("sample_name", F.explode(F.array(sample_name, F.lit("full"))))
        .groupBy("symbol", "sample_name", "direction")
        .agg(
            F.count("*").alias("n"),
            F.sum("log_return").alias("sum_return"),
            F.avg("log_return").alias("mean_return"),
        )
    )


def compute_cumulative_returns(
    series: DataFrame, in_sample_share: float, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute cumulative long-short and long-only log returns and flag the sample split.

    Both curves are null on days without a return. ``is_split`` is intended for charts. It is
    based on all bars, so it can differ by a day from the split used by the edge gate.
    """
    date_window = Window.partitionBy(*keys).orderBy("et_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_before_split = F.floor(F.count("*").over(full_window) * in_sample_share)
    has_return = F.col("log_return").isNotNull()
    return series.select(
        *keys,
        "et_date",
        "signal",
        F.when(has_return, F.sum("trade_log_return").over(running_window)).alias(
            "long_short_curve"
        ),
        F.when(has_return, F.sum("long_only_return").over(running_window)).alias(
            "long_only_curve"
        ),
        (F.row_number().over(date_window) == n_before_split + 1).alias("is_split"),
    )


def signal_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute returns, signals and trade returns for every bar in the lookback before ``as_of``."""
    return compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )


def direction_buckets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Aggregate each symbol's returns by the direction of the previous day's move."""
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    return series.groupBy("symbol", "direction").agg(
        F.count("log_return").alias("n"),
        F.coalesce(F.sum("log_return"), F.lit(0.0)).alias("sum_return"),
        F.avg("log_return").alias("mean_return"),
    )


def sample_buckets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Aggregate in-sample, out-of-sample and full-sample returns after up and down days."""
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )
    return aggregate_returns_by_sample(series, settings.in_sample_share)


def edge_gate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each symbol's edge gate result, its sample split and the four mean returns tested."""
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    in_sample = F.col("in_sample")
    return (
        split_by_time(series, settings.in_sample_share)
        .groupBy("symbol")
        .agg(
            F.count_if(in_sample).alias("n_in"),
            F.count_if(~in_sample).alias("n_out"),
            F.min(F.when(~in_sample, F.col("et_date"))).alias("first_out_date"),
            *mean_reversion_metrics(in_sample),
        )
    )


def backtest_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the edge gate result and trade metrics for every symbol.

    Failing symbols are included. On every row, ``any_pass`` indicates whether any symbol passed.
    """
    ensure_checkpoint_dir(spark)
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    # The metrics are used twice below; checkpoint them to avoid rescanning the bars.
    metrics = (
        split_by_time(series, settings.in_sample_share)
        .groupBy("symbol")
        .agg(
            *mean_reversion_metrics(F.col("in_sample")),
            *trade_metrics(F.col("trade_log_return"), settings.periods_per_year),
        )
        .checkpoint()
    )
    return metrics.select(
        "symbol",
        "edge_holds",
        "n_trades",
        "win_rate",
        "gross_return",
        "daily_sharpe",
        "annual_sharpe",
        metrics.agg(F.bool_or("edge_holds")).scalar().alias("any_pass"),
    )


def cumulative_returns(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute each symbol's cumulative long-short log return by date for charting."""
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )
    return compute_cumulative_returns(series, settings.in_sample_share).select(
        "symbol",
        "et_date",
        F.col("long_short_curve").alias("cum_log_return"),
        "is_split",
    )


def backtest_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    price_columns: Sequence[str] = ("open", "close"),
) -> DataFrame:
    """Write and return long-short and long-only curves for each symbol and price column.

    An edge that appears on closes but not on opens may be an artefact of the closing auction. A
    bar whose price is not finite and positive is retained, but it and the next bar have null
    returns. Output is written to ``backtest_curves``, partitioned by ``as_of`` and
    ``price_column``; a rerun overwrites only the partitions it writes.
    """
    if not price_columns or not set(price_columns) <= set(PRICE_COLUMNS):
        raise ValueError(f"price_columns must be some of {', '.join(PRICE_COLUMNS)}")
    output_dir = output_dir or new_output_dir(spark, "backtest_curves")
    curves_dir = f"{output_dir}/backtest_curves/as_of={as_of}"

    start_date = settings.lookback_start(as_of)
    col_names = sorted(set(price_columns))
    bars = load_bars(spark, data_dir, start_date, as_of)

    # Size partitions by row count. Spark would size them by shuffle bytes, which are low for bars.
    max_rows = (
        bars.select("symbol").distinct().count()
        * (as_of - start_date).days
        * len(col_names)
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(max_rows / CURVE_ROWS_PER_TASK)
    )

    # Put price_column first so the partitioned write can reuse the window sort.
    keys = ["price_column", "symbol"]
    price = F.col("price")
    price_structs = [
        F.struct(F.lit(name).alias("price_column"), F.col(name).alias("price"))
        for name in col_names
    ]
    prices = (
        bars.repartition(n_partitions, "symbol")
        .select(*BAR_KEY, F.inline(F.array(*price_structs)))
        .withColumn("close", F.when(is_finite(price) & (price > 0), price))
    )
    curves = compute_cumulative_returns(
        compute_reversal_series(prices, keys), settings.in_sample_share, keys
    )
    curves = curves.select("symbol", *curves.drop("symbol").columns)
    (
        curves.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("price_column")
        .parquet(curves_dir)
    )
    stored_curves = spark.read.schema(curves.schema).parquet(curves_dir)
    return stored_curves.filter(F.col("price_column").isin(*price_columns)).select(
        curves.columns
    )
