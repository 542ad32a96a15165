"""Aggregate expressions for return metrics and mean-reversion checks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.settings import EPSILON


def sharpe_ratio(log_return: Column) -> Column:
    """Return the per-period Sharpe ratio (mean / sample stddev); 0 if constant or a single row."""
    stddev = F.stddev_samp(log_return)
    return F.when(stddev > EPSILON, F.avg(log_return) / stddev).otherwise(0.0)


def trade_metrics(
    log_return: Column, periods_per_year: int, win_above: float = 0.0
) -> list[Column]:
    """Aggregate non-null log returns into trade count, win rate, compound return and Sharpe ratios.

    A trade is a win if its return exceeds ``win_above``, so a flat day counts as a trade but not a
    win. All metrics are zero for a group with no trades.
    """
    daily_sharpe = sharpe_ratio(log_return)
    return [
        F.count(log_return).alias("n_trades"),
        F.coalesce(F.avg((log_return > win_above).cast("double")), F.lit(0.0)).alias(
            "win_rate"
        ),
        F.coalesce(F.expm1(F.sum(log_return)), F.lit(0.0)).alias("gross_return"),
        daily_sharpe.alias("daily_sharpe"),
        (daily_sharpe * math.sqrt(periods_per_year)).alias("annual_sharpe"),
    ]


def is_mean_reverting(down_mean: Column, up_mean: Column) -> Column:
    """Check that prices rise on average after down days and fall after up days; false if null."""
    return F.coalesce((down_mean > EPSILON) & (up_mean < -EPSILON), F.lit(False))


def mean_reversion_metrics(in_sample: Column) -> list[Column]:
    """Return mean ``log_return`` by ``direction`` in and out of sample, and whether both revert.

    Rows where ``in_sample`` is null are excluded from both samples.
    """
    log_return = F.col("log_return")
    after_down = F.col("direction") == -1
    in_down = F.avg(F.when(in_sample & after_down, log_return))
    in_up = F.avg(F.when(in_sample & ~after_down, log_return))
    out_down = F.avg(F.when(~in_sample & after_down, log_return))
    out_up = F.avg(F.when(~in_sample & ~after_down, log_return))
    return [
        in_down.alias("in_down_mean"),
        in_up.alias("in_up_mean"),
        out_down.alias("out_down_mean"),
        out_up.alias("out_up_mean"),
        (is_mean_reverting(in_down, in_up) & is_mean_reverting(out_down, out_up)).alias(
            "edge_holds"
        ),
    ]
