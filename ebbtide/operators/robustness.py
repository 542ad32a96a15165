"""Robustness checks for the reversal edge: fees, execution lag, periods, parameters and noise.

A single in-sample/out-of-sample split is weak evidence. Each job tests the sensitivity of a
symbol's result to one assumption. A symbol has at most one bar per day of the lookback, which
bounds the size of every per-symbol window partition and collected list.
"""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.statistics import (
    mean_reversion_metrics,
    is_mean_reverting,
    sharpe_ratio,
    trade_metrics,
)
from ebbtide.operators.signals import compute_reversal_series, split_by_time
from ebbtide.settings import AS_OF, HOLDOUT_START, EPSILON, Settings
from ebbtide.sources.bars import clean_bars, load_bars
from ebbtide.sources.schemas import RAW_BARS_SCHEMA
from ebbtide.sources.storage import ensure_checkpoint_dir

BASIS_POINTS = 10_000
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def strategy_mode_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute long-short, long-only and buy-and-hold metrics and maximum drawdown per symbol."""
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    return_cols = {
        "long_short": "trade_log_return",
        "long_only": "long_only_return",
        "hold": "log_return",
    }
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("et_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Cumulative log returns start at 0, so peaks are floored at 0. Compute them as separate
    # columns to reuse the existing sort order, then unpivot to one row per strategy.
    curves = series.withColumns(
        {name: F.sum(col).over(running_window) for name, col in return_cols.items()}
    )
    curves = curves.withColumns(
        {f"{name}_peak": F.max(name).over(running_window) for name in return_cols}
    )
    strategy_structs = [
        F.struct(
            F.lit(name).alias("strategy"),
            F.col(return_col).alias("trade"),
            (F.col(name) - F.greatest(f"{name}_peak", F.lit(0.0))).alias(
                "log_drawdown"
            ),
        )
        for name, return_col in return_cols.items()
    ]
    return (
        curves.select("symbol", F.inline(F.array(*strategy_structs)))
        .groupBy("symbol", "strategy")
        .agg(
            *trade_metrics(F.col("trade"), settings.periods_per_year),
            F.coalesce(F.expm1(F.min("log_drawdown")) * 100, F.lit(0.0)).alias(
                "max_drawdown_pct"
            ),
        )
        .drop("daily_sharpe")
    )


def net_of_fees_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    fees_bps: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute each symbol's net metrics at each per-trade fee, along with its break-even fee."""
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    net_log_return = F.col("trade_log_return") - F.col("fee_bps") / BASIS_POINTS
    break_even_bps = F.coalesce(F.avg("trade_log_return") * BASIS_POINTS, F.lit(0.0))
    return (
        series.withColumn("fee_bps", F.explode(F.lit(list(fees_bps))))
        .groupBy("symbol", "fee_bps")
        .agg(
            *trade_metrics(net_log_return, settings.periods_per_year),
            break_even_bps.alias("break_even_bps"),
        )
        .withColumnRenamed("gross_return", "net_return")
        .drop("daily_sharpe")
    )


def delayed_fill_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compare performance with and without a one-bar execution lag over the same dates.

    The backtest applies each day's signal to that day's return. A live order is not filled until
    that day's close, so it earns the following day's return instead.
    """
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    date_window = Window.partitionBy("symbol").orderBy("et_date")
    valid_signal = F.when(F.col("lag_return").isNotNull(), F.col("signal"))
    trades = series.select(
        "symbol",
        F.col("trade_log_return").alias("prompt"),
        (F.lag(valid_signal).over(date_window) * F.col("log_return")).alias("delayed"),
    )
    annualization_factor = math.sqrt(settings.periods_per_year)
    return (
        trades.where(F.col("delayed").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_trades"),
            F.expm1(F.sum("prompt")).alias("prompt_return"),
            F.expm1(F.sum("delayed")).alias("delayed_return"),
            (sharpe_ratio(F.col("prompt")) * annualization_factor).alias(
                "prompt_sharpe"
            ),
            (sharpe_ratio(F.col("delayed")) * annualization_factor).alias(
                "delayed_sharpe"
            ),
        )
    )


def flip_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backtest each symbol under the daily run's rule that a signal flip only closes the position.

    The baseline backtest reverses a position overnight, but an account is flat for a day first.
    ``n_flat`` counts those days, and ``ideal_return`` is the baseline return without the rule.
    """
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    # A repeated signal always holds a position. Consecutive flips alternate between closing and
    # opening one, so days at an odd offset from the last repeated signal are flat.
    date_window = Window.partitionBy("symbol").orderBy("et_date")
    signal, day = F.col("signal"), F.col("day")
    is_repeat = signal == F.coalesce(F.lag(signal).over(date_window), signal)
    trades = (
        series.withColumn("day", F.row_number().over(date_window))
        .withColumn("repeat_day", F.when(is_repeat, day))
        .withColumn("is_flat", (day - F.max("repeat_day").over(date_window)) % 2 == 1)
    )
    trade_return = F.when(F.col("is_flat"), 0.0).otherwise(F.col("trade_log_return"))
    return (
        trades.groupBy("symbol")
        .agg(
            *trade_metrics(trade_return, settings.periods_per_year),
            F.count_if("is_flat").alias("n_flat"),
            F.coalesce(F.expm1(F.sum("trade_log_return")), F.lit(0.0)).alias(
                "ideal_return"
            ),
        )
        .drop("daily_sharpe")
    )


def signal_revisions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """How much of each symbol's backtest rests on closes that were only corrected later.

    A live run acts on bars as they first arrive. This trades the signals of those first closes at
    the final prices, and counts the trades in which that means the opposite side.
    """
    raw_bars = spark.read.schema(RAW_BARS_SCHEMA).parquet(
        f"{data_dir}/raw_bars.parquet"
    )
    bars = clean_bars(raw_bars, settings.lookback_start(as_of), as_of)

    date_window = Window.partitionBy("symbol").orderBy("et_date")
    final_signal, first_signal = (
        F.when(
            F.lag(close_col).over(date_window) > F.lag(close_col, 2).over(date_window),
            -1,
        ).otherwise(1)
        for close_col in ("close", "first_close")
    )
    log_return = F.coalesce(
        F.log(F.col("close") / F.lag("close").over(date_window)), F.lit(0.0)
    )
    daily_comparison = bars.select(
        "symbol",
        (F.col("first_close") != F.col("close")).alias("is_revised"),
        (first_signal != final_signal).alias("is_reversed"),
        (final_signal * log_return).alias("final_trade"),
        (first_signal * log_return).alias("first_trade"),
    )
    return daily_comparison.groupBy("symbol").agg(
        F.count("*").alias("n_bars"),
        F.count_if("is_revised").alias("n_revised"),
        F.count_if("is_reversed").alias("n_reversed"),
        F.expm1(F.sum("final_trade")).alias("backtest_return"),
        F.expm1(F.sum("first_trade")).alias("as_seen_return"),
    )


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    min_train_rows: int = 60,
) -> DataFrame:
    """Evaluate the edge per symbol on each quarter (test) and on all earlier bars (train)."""
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    return_after_down = F.when(F.col("direction") == -1, F.col("log_return"))
    return_after_up = F.when(F.col("direction") == 1, F.col("log_return"))
    quarterly_stats = (
        series.where(F.col("lag_return").isNotNull())
        .groupBy("symbol", F.trunc("et_date", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("n_test"),
            F.sum(return_after_down).alias("down_sum"),
            F.count(return_after_down).alias("n_down"),
            F.sum(return_after_up).alias("up_sum"),
            F.count(return_after_up).alias("n_up"),
            is_mean_reverting(F.avg(return_after_down), F.avg(return_after_up)).alias(
                "test_holds"
            ),
            F.expm1(F.sum("trade_log_return")).alias("test_return"),
        )
    )

    train_window = (
        Window.partitionBy("symbol")
        .orderBy("quarter_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    down_mean = F.try_divide(
        F.sum("down_sum").over(train_window), F.sum("n_down").over(train_window)
    )
    up_mean = F.try_divide(
        F.sum("up_sum").over(train_window), F.sum("n_up").over(train_window)
    )
    return quarterly_stats.select(
        "symbol",
        "quarter_start",
        F.sum("n_test").over(train_window).alias("n_train"),
        "n_test",
        is_mean_reverting(down_mean, up_mean).alias("train_holds"),
        "test_holds",
        "test_return",
    ).where(F.col("n_train") >= min_train_rows)


def rolling_edge_monitor(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    window_bars: int = 63,
) -> DataFrame:
    """Test the edge over a rolling window of bars and flag the dates on which it stops holding."""
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    date_window = Window.partitionBy("symbol").orderBy("et_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_down = (F.col("direction") == -1).cast("int")
    sum_exprs = {
        "n_down": F.sum(is_down),
        "n_up": F.sum(1 - is_down),
        "down_sum": F.sum(is_down * F.col("log_return")),
        "up_sum": F.sum((1 - is_down) * F.col("log_return")),
    }
    # Subtract running totals because Spark would recompute a sliding frame for every row.
    rolling_totals = (
        series.where(F.col("lag_return").isNotNull())
        .withColumns(
            {name: expr.over(running_window) for name, expr in sum_exprs.items()}
        )
        .withColumns(
            {
                name: F.col(name) - F.lag(name, window_bars, 0).over(date_window)
                for name in sum_exprs
            }
        )
        .where(F.col("n_down") + F.col("n_up") == window_bars)
    )
    return (
        rolling_totals.select(
            "symbol",
            "et_date",
            F.try_divide("down_sum", "n_down").alias("down_mean"),
            F.try_divide("up_sum", "n_up").alias("up_mean"),
        )
        .withColumn(
            "edge_holds", is_mean_reverting(F.col("down_mean"), F.col("up_mean"))
        )
        .withColumn(
            "edge_died",
            F.lag("edge_holds", 1, False).over(date_window) & ~F.col("edge_holds"),
        )
    )


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookbacks: Sequence[int] = (1, 3, 5),
    split_percents: Sequence[int] = (50, 75, 90),
) -> DataFrame:
    """Evaluate the edge gate for every lookback and split to measure parameter sensitivity."""
    start_dates = {
        years: Settings(lookback_years=years).lookback_start(as_of)
        for years in lookbacks
    }
    series = compute_reversal_series(
        load_bars(spark, data_dir, min(start_dates.values()), as_of)
    )

    # A row is usable if both closes used by its lagged return fall within the lookback. Usable
    # rows are always the most recent ones, so all lookbacks can share one series and one sort.
    date_window = Window.partitionBy("symbol").orderBy("et_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookback_structs = [
        F.struct(
            F.lit(years).alias("lookback_years"),
            (F.col("et_date") >= start_date).alias("in_range"),
            F.count_if(F.col("lag_start") >= start_date)
            .over(full_window)
            .alias("n_usable"),
        )
        for years, start_date in start_dates.items()
    ]
    sweep_rows = (
        series.withColumn("lag_start", F.lag("et_date", 2).over(date_window))
        .withColumn(
            "n_later", F.count("*").over(full_window) - F.row_number().over(date_window)
        )
        .withColumn("lookbacks", F.array(*lookback_structs))
        .select("*", F.inline("lookbacks"))
        .where(F.col("in_range"))
        .withColumn("split_pct", F.explode(F.lit(list(split_percents))))
    )

    usable_rank = F.col("n_usable") - F.col("n_later")
    in_sample = F.col("in_sample")
    trade_return = F.col("trade_log_return")
    return (
        sweep_rows.withColumn(
            "in_sample",
            F.when(
                usable_rank >= 1,
                usable_rank * 100 <= F.col("n_usable") * F.col("split_pct"),
            ),
        )
        .groupBy("symbol", "lookback_years", "split_pct")
        .agg(
            F.count_if(in_sample).alias("n_in"),
            F.count_if(~in_sample).alias("n_out"),
            *mean_reversion_metrics(in_sample),
            F.expm1(F.sum(F.when(in_sample, trade_return).otherwise(0.0))).alias(
                "in_return"
            ),
            F.expm1(F.sum(F.when(~in_sample, trade_return).otherwise(0.0))).alias(
                "out_return"
            ),
        )
        .drop("in_down_mean", "in_up_mean", "out_down_mean", "out_up_mean")
    )


def horizon_edge(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Classify each symbol's daily, weekly and monthly regime as reverting, momentum or neither."""
    bars = load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)

    # A bar is the last of its period if the symbol has no next bar or it falls in a later period.
    date_window = Window.partitionBy("symbol").orderBy("et_date")
    next_period_start = (
        F.when(F.col("horizon") == "week", F.trunc("next_date", "week"))
        .when(F.col("horizon") == "month", F.trunc("next_date", "month"))
        .otherwise(F.col("next_date"))
    )
    period_closes = (
        bars.withColumn("next_date", F.lead("et_date").over(date_window))
        .withColumn("horizon", F.explode(F.lit(["day", "week", "month"])))
        .where(F.col("next_date").isNull() | (next_period_start > F.col("et_date")))
    )

    horizon_window = Window.partitionBy("symbol", "horizon").orderBy("et_date")
    down_mean = F.col("down_mean")
    up_mean = F.col("up_mean")
    regime = (
        F.when(is_mean_reverting(down_mean, up_mean), "reverting")
        .when(is_mean_reverting(-down_mean, -up_mean), "momentum")
        .otherwise("neither")
    )
    return (
        period_closes.withColumn(
            "log_return", F.log(F.col("close") / F.lag("close").over(horizon_window))
        )
        .withColumn("lag_return", F.lag("log_return").over(horizon_window))
        .groupBy("symbol", "horizon")
        .agg(
            F.count("lag_return").alias("n_periods"),
            F.avg(F.when(F.col("lag_return") <= 0, F.col("log_return"))).alias(
                "down_mean"
            ),
            F.avg(F.when(F.col("lag_return") > 0, F.col("log_return"))).alias(
                "up_mean"
            ),
        )
        .withColumn("regime", regime)
    )


def gated_portfolio_holdout(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Compare the holdout performance of symbols that passed and failed the edge gate.

    The gate uses only bars before ``holdout_start``. From that date, each group is held as an
    equal-weight portfolio. Symbols that stop trading keep their weight with a zero return, which
    avoids survivorship bias.
    """
    ensure_checkpoint_dir(spark)
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    # Set the lagged return to null on holdout rows to exclude them from both gate samples.
    is_pre_holdout = F.col("et_date") < holdout_start
    series = series.withColumn(
        "lag_return", F.when(is_pre_holdout, F.col("lag_return"))
    )
    holdout_struct = F.struct("et_date", F.expm1("trade_log_return").alias("gain"))
    gate_results = (
        split_by_time(series, settings.in_sample_share)
        .groupBy("symbol")
        .agg(
            F.bool_or(is_pre_holdout).alias("was_listed"),
            *mean_reversion_metrics(F.col("in_sample")),
            F.collect_list(F.when(~is_pre_holdout, holdout_struct)).alias("held_out"),
        )
        .where(F.col("was_listed"))
        .select(F.col("edge_holds").alias("passed"), "held_out")
        .checkpoint()
    )

    group_sizes = gate_results.groupBy("passed").agg(F.count("*").alias("n_symbols"))
    running_window = Window.partitionBy("passed").orderBy("et_date")
    return (
        gate_results.select("passed", F.inline("held_out"))
        .groupBy("passed", "et_date")
        .agg(F.sum("gain").alias("gain"))
        .join(F.broadcast(group_sizes), "passed")
        .withColumn("portfolio_return", F.log1p(F.col("gain") / F.col("n_symbols")))
        .withColumn(
            "equity",
            settings.starting_capital
            * F.exp(F.sum("portfolio_return").over(running_window)),
        )
        .drop("gain")
    )


def trade_return_quantiles(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute market-wide quantiles of daily trade returns, per month and overall (``all``).

    Quantiles are approximated with mergeable sketches; the rank error is at most ``n / accuracy``.
    """
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )

    quantiles = F.percentile_approx(
        "trade_log_return", list(RETURN_QUANTILES.values()), accuracy
    )
    return (
        series.where(F.col("trade_log_return").isNotNull())
        .withColumn("month", F.trunc("et_date", "month"))
        .rollup("month")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("period"),
            "n",
            *[
                F.col("quantiles")[i].alias(name)
                for i, name in enumerate(RETURN_QUANTILES)
            ],
        )
    )


def sharpe_bootstrap(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    n_draws: int = 100,
    n_shuffles: int = 30,
    min_trades: int = 30,
) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each symbol's annualized Sharpe ratio.

    A resample is represented as a vector of draw counts per trade. Each of ``n_draws`` vectors is
    applied to ``n_shuffles`` permutations of the trades, so one matrix product yields thousands of
    resamples from few random numbers. The RNG is seeded by symbol and the returns are presorted,
    so the interval is deterministic regardless of row order or task retries.
    """
    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )
    annualization_factor = math.sqrt(settings.periods_per_year)

    @F.pandas_udf("sharpe_low double, sharpe_high double")
    def compute_sharpe_interval(seeds: pd.Series, samples: pd.Series) -> pd.DataFrame:
        intervals = []
        for seed, returns in zip(seeds, samples):
            n, rng = len(returns), np.random.default_rng(seed)
            indices = (
                rng.integers(n, size=(n_draws, n)) + n * np.arange(n_draws)[:, None]
            )
            counts = np.bincount(indices.ravel(), minlength=indices.size).reshape(
                indices.shape
            )

            # Center on the median so identical returns have a standard deviation of exactly 0.
            median = returns[n // 2]
            centered = rng.permuted(
                np.tile(returns - median, (n_shuffles, 1)), axis=1
            ).T
            sums = counts @ centered
            sum_squares = counts @ centered**2
            mean = median + sums / n
            stddev = np.sqrt(np.maximum(sum_squares - sums**2 / n, 0) / (n - 1))
            sharpe = (
                mean / np.where(stddev > EPSILON, stddev, np.inf) * annualization_factor
                + 0.0
            )
            intervals.append(np.quantile(sharpe, [0.05, 0.95], method="inverted_cdf"))
        return pd.DataFrame(intervals, columns=["sharpe_low", "sharpe_high"])

    return (
        series.groupBy("symbol")
        .agg(
            *trade_metrics(F.col("trade_log_return"), settings.periods_per_year),
            F.sort_array(F.collect_list("trade_log_return")).alias("trades"),
        )
        .where(F.col("n_trades") >= min_trades)
        .withColumn("interval", compute_sharpe_interval(F.crc32("symbol"), "trades"))
        .select("symbol", "n_trades", "annual_sharpe", "interval.*")
    )
