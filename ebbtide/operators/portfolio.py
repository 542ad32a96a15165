"""Portfolio weights and strategy backtests for each account.

An account lists symbols in ``universe`` and may assign them weights in ``weights``. The backtest
rebalances to those weights daily. Capital that is unallocated, or allocated to a symbol with no
bar that day, stays in cash.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide.functions.columns import is_finite
from ebbtide.functions.skew import salted_join, with_group_totals
from ebbtide.functions.statistics import trade_metrics
from ebbtide.operators.performance import get_daily_equity, with_pnl_and_returns
from ebbtide.operators.signals import compute_reversal_series
from ebbtide.settings import AS_OF, HOLDOUT_START, EPSILON, Settings
from ebbtide.sources.bars import load_bars
from ebbtide.sources.schemas import (
    ACCOUNTS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    UNIVERSE_SCHEMA,
    WEIGHTS_SCHEMA,
)
from ebbtide.sources.storage import ensure_checkpoint_dir

HOLDING_KEY = ["account_id", "symbol"]

# Weights must sum to at most 1 (no leverage), with a tolerance for rounding error.
MAX_TOTAL_WEIGHT = 1 + 1e-9

# Keep salt buckets small, because each holding explodes into one row per day after the join.
HOLDERS_PER_SLICE = 200

# P&L attribution splits an account's lookback into one date bucket per this many holdings.
HOLDINGS_PER_STRETCH = 200


def _check_settings(universe: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per account and listed or weighted symbol, with account-level checks.

    Weight entries are deduplicated per account and symbol, keeping the latest by ``seq``.
    """
    symbols = (
        universe.unionByName(weights, allowMissingColumns=True)
        .groupBy(*HOLDING_KEY)
        .agg(
            F.count_if(F.col("seq").isNull()).alias("times_listed"),
            (F.count("seq") > 0).alias("has_entry"),
            F.max_by("weight", "seq").alias("weight"),
        )
    )
    symbol = F.col("symbol")
    weight = F.col("weight")
    has_entry = F.col("has_entry")
    is_valid_weight = is_finite(weight) & (weight >= 0)
    return with_group_totals(
        symbols,
        keys=["account_id"],
        spread_by="symbol",
        totals={
            "n_listed": (F.sum, F.col("times_listed")),
            "has_entries": (F.max, has_entry),
            "unknown_symbol": (F.min, F.when(F.col("times_listed") == 0, symbol)),
            "bad_symbol": (F.min, F.when(has_entry & ~is_valid_weight, symbol)),
            "total_weight": (F.sum, F.when(is_finite(weight), weight).otherwise(0.0)),
        },
    )


def find_settings_violations(
    accounts: DataFrame, universe: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return one row per account and violation, with the first offending symbol or total weight."""
    checks = (
        _check_settings(universe, weights)
        .select(
            "account_id", "n_listed", "unknown_symbol", "bad_symbol", "total_weight"
        )
        .distinct()
    )
    violations = F.array(
        F.when(F.coalesce("n_listed", F.lit(0)) == 0, "empty_universe"),
        F.when(F.col("unknown_symbol").isNotNull(), "unknown_symbol"),
        F.when(F.col("bad_symbol").isNotNull(), "bad_weight"),
        F.when(F.col("total_weight") > MAX_TOTAL_WEIGHT, "sum_above_one"),
    )
    violation = F.col("violation")
    return (
        accounts.join(checks, "account_id", "left")
        .withColumn("violation", F.explode(F.array_compact(violations)))
        .select(
            "account_id",
            violation,
            F.when(violation == "unknown_symbol", F.col("unknown_symbol"))
            .when(violation == "bad_weight", F.col("bad_symbol"))
            .alias("symbol"),
            F.when(violation == "sum_above_one", F.col("total_weight")).alias("total"),
        )
    )


def resolve_account_holdings(
    accounts: DataFrame, universe: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each valid account's weight per listed symbol, with its equity and long-only flag.

    Accounts without weight entries are equal-weighted across listings, so a duplicate listing
    leaves its allocation in cash. Otherwise, listed symbols without an entry get zero weight.
    Weights are not normalized.
    """
    valid_settings = _check_settings(universe, weights).filter(
        F.col("unknown_symbol").isNull()
        & F.col("bad_symbol").isNull()
        & (F.col("total_weight") <= MAX_TOTAL_WEIGHT)
    )
    has_entries = F.col("has_entries")
    has_entry = F.col("has_entry")
    return valid_settings.join(accounts, "account_id").select(
        *HOLDING_KEY,
        F.when(has_entry, F.col("weight"))
        .when(has_entries, 0.0)
        .otherwise(1 / F.col("n_listed"))
        .alias("weight"),
        F.when(has_entry, "given")
        .when(has_entries, "none")
        .otherwise("equal")
        .alias("origin"),
        "equity",
        F.coalesce("long_only", F.lit(False)).alias("long_only"),
    )


def collect_symbol_histories(series: DataFrame) -> DataFrame:
    """Collect each symbol's dates, simple trade returns and trade sides into a ``days`` array.

    The lookback bounds the array size. Joining accounts to one row per symbol and then exploding
    the array is much cheaper than sorting and joining one row per symbol and day.
    """
    simple_return = F.expm1(F.coalesce("trade_log_return", F.lit(0.0)))
    day_struct = F.struct(
        "et_date", simple_return.alias("gain"), (F.col("signal") < 0).alias("is_short")
    )
    return series.groupBy("symbol").agg(F.collect_list(day_struct).alias("days"))


def _daily_holding_returns(holdings: DataFrame, histories: DataFrame) -> DataFrame:
    """Return ``gain`` per holding and date, zeroed on short signals for long-only accounts."""
    simple_return = F.when(F.col("long_only") & F.col("is_short"), 0.0).otherwise(
        F.col("gain")
    )
    return (
        salted_join(
            holdings,
            histories,
            ["symbol"],
            "account_id",
            rows_per_slice=HOLDERS_PER_SLICE,
        )
        .select(*holdings.columns, F.inline("days"))
        .select(*holdings.columns, "et_date", simple_return.alias("gain"))
    )


def daily_portfolio_returns(
    holdings: DataFrame, histories: DataFrame, date_bucket: Column | None = None
) -> DataFrame:
    """Compute each account's log return for every date on which a weighted symbol has a bar.

    If given, ``date_bucket`` numbers contiguous ranges of an account's dates. The result then
    keeps one row per holding and date, with its ``weighted_gain``, and is partitioned by account
    and date bucket (the ``stretch`` column).
    """
    holding_returns = _daily_holding_returns(
        holdings.filter(F.col("weight") > 0), histories
    )
    holding_returns = holding_returns.withColumn(
        "weighted_gain", F.col("weight") * F.col("gain")
    )
    simple_return = F.sum("weighted_gain")
    if date_bucket is None:
        return holding_returns.groupBy("account_id", "et_date").agg(
            F.log1p(simple_return).alias("portfolio_return")
        )

    date_window = Window.partitionBy("account_id", "stretch").orderBy("et_date")
    same_date_window = date_window.rangeBetween(Window.currentRow, Window.currentRow)
    holding_returns = holding_returns.select(
        *HOLDING_KEY, date_bucket.alias("stretch"), "weighted_gain", "et_date"
    )
    return holding_returns.withColumn(
        "portfolio_return", F.log1p(simple_return.over(same_date_window))
    )


def compound_equity(returns: DataFrame, starting_capital: float) -> DataFrame:
    """Add ``equity``: the starting capital compounded by the cumulative portfolio return."""
    cumulative_window = (
        Window.partitionBy("account_id")
        .orderBy("et_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    growth = F.exp(F.sum("portfolio_return").over(cumulative_window))
    return returns.withColumn("equity", starting_capital * growth)


def _growth_factor(window: WindowSpec) -> Column:
    """Return the compound portfolio growth factor over a window frame, or 1 if it has no returns."""
    return F.exp(F.coalesce(F.sum("portfolio_return").over(window), F.lit(0.0)))


def score_portfolios(returns: DataFrame, periods_per_year: int) -> DataFrame:
    """Compute metrics from each account's daily returns. Break-even days do not count as wins."""
    return (
        returns.groupBy("account_id")
        .agg(
            *trade_metrics(
                F.col("portfolio_return"), periods_per_year, win_above=EPSILON
            )
        )
        .withColumnRenamed("n_trades", "n_days")
    )


def weight_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settings violations that exclude an account from trading and backtesting.

    A valid account lists at least one symbol and weights only listed symbols. Its weights are
    finite, non-negative and sum to at most 1.
    """
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    return find_settings_violations(accounts, universe, weights)


def resolve_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved weight and its origin for each listed symbol of every valid account."""
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")
    return resolve_account_holdings(accounts, universe, weights).select(
        *HOLDING_KEY, "weight", "origin"
    )


def portfolio_returns(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute each account's daily backtest return, including symbols that fail the gate."""
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")

    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )
    holdings = resolve_account_holdings(accounts, universe, weights)
    return daily_portfolio_returns(holdings, collect_symbol_histories(series))


def portfolio_equity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute each account's daily backtest returns and compounded equity curve."""
    returns = portfolio_returns(spark, data_dir, as_of, settings)
    return compound_equity(returns, settings.starting_capital)


def portfolio_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute the win rate, compound return and Sharpe ratios of each account's backtest."""
    returns = portfolio_returns(spark, data_dir, as_of, settings)
    return score_portfolios(returns, settings.periods_per_year)


def portfolio_attribution(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Attribute each account's backtest P&L to its symbols, in currency units.

    A symbol's daily P&L is its weighted return times the account's opening equity, so the
    contributions sum to the account's total P&L.

    The daily rows are shuffled once, by account and date bucket (``stretch``). Most accounts have
    a single bucket. Those with many holdings get more, so they need not fit in a single task.
    """
    ensure_checkpoint_dir(spark)
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")

    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )
    histories = collect_symbol_histories(series)
    holdings = resolve_account_holdings(accounts, universe, weights).filter(
        F.col("weight") > 0
    )

    account_window = Window.partitionBy("account_id")
    start_date = settings.lookback_start(as_of)
    n_buckets = F.ceil(F.count("*").over(account_window) / HOLDINGS_PER_STRETCH)
    holdings = holdings.withColumn("n_stretches", n_buckets).checkpoint()
    elapsed_fraction = (
        F.datediff("et_date", F.lit(start_date)) / (as_of - start_date).days
    )
    holding_returns = daily_portfolio_returns(
        holdings, histories, F.floor(elapsed_fraction * F.col("n_stretches"))
    )

    # Keep each date's return on its last row only, so summing preceding rows excludes that date.
    date_window = Window.partitionBy("account_id", "stretch").orderBy("et_date")
    is_last_for_date = ~F.lead("et_date").over(date_window).eqNullSafe(F.col("et_date"))
    growth = _growth_factor(date_window.rowsBetween(Window.unboundedPreceding, -1))
    bucket_pnl = (
        holding_returns.withColumn(
            "portfolio_return", F.when(is_last_for_date, F.col("portfolio_return"))
        )
        .withColumn("opening_equity", settings.starting_capital * growth)
        .groupBy(*HOLDING_KEY, "stretch")
        .agg(
            F.count("*").alias("n_days"),
            F.sum(F.col("weighted_gain") * F.col("opening_equity")).alias("pnl"),
            F.sum("portfolio_return").alias("portfolio_return"),
        )
        .checkpoint()
    )

    # Each bucket's P&L assumes the starting capital, so scale it by the growth of earlier buckets.
    prior_growth = _growth_factor(
        account_window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    )
    scale_factors = (
        bucket_pnl.groupBy("account_id", "stretch")
        .agg(F.sum("portfolio_return").alias("portfolio_return"))
        .select("account_id", "stretch", prior_growth.alias("scale"))
    )
    holding_pnl = (
        bucket_pnl.join(scale_factors, ["account_id", "stretch"])
        .groupBy(*HOLDING_KEY)
        .agg(
            F.sum("n_days").alias("n_days"),
            F.sum(F.col("pnl") * F.col("scale")).alias("pnl"),
        )
    )
    return (
        holdings.select(*HOLDING_KEY, "weight")
        .join(holding_pnl, HOLDING_KEY, "left")
        .fillna({"n_days": 0, "pnl": 0.0})
    )


def live_vs_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compare each account's live and backtest returns between consecutive equity observations.

    A large tracking error means that live trading has diverged from the backtested strategy.
    """
    ensure_checkpoint_dir(spark)
    snapshots = spark.read.schema(SNAPSHOTS_SCHEMA).parquet(
        f"{data_dir}/snapshots.parquet"
    )
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")

    # Dates up to the first snapshot have no live return, so filter them out before joining to
    # accounts. Keep each symbol's first bar so that every account with a portfolio has a row.
    first_snapshot_date = snapshots.agg(F.min("et_date")).scalar()
    bars = load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    series = compute_reversal_series(bars).filter(
        (F.col("et_date") > first_snapshot_date) | F.col("log_return").isNull()
    )
    holdings = resolve_account_holdings(accounts, universe, weights)
    model_returns = daily_portfolio_returns(holdings, collect_symbol_histories(series))
    live_returns = (
        with_pnl_and_returns(get_daily_equity(snapshots))
        .filter(F.col("et_date") < as_of)
        .select("account_id", "et_date", "log_return", F.lit(True).alias("is_reading"))
    )

    # Union both series per account. A period's model return is then the change in the cumulative
    # model return between consecutive equity observations.
    date_window = Window.partitionBy("account_id").orderBy("et_date")
    account_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    periods = (
        model_returns.unionByName(live_returns, allowMissingColumns=True)
        .withColumn(
            "model_total",
            F.coalesce(F.sum("portfolio_return").over(date_window), F.lit(0.0)),
        )
        .withColumn(
            "has_portfolio", F.count("portfolio_return").over(account_window) > 0
        )
        .filter(F.col("is_reading") & F.col("has_portfolio"))
        .withColumn(
            "model", F.col("model_total") - F.lag("model_total").over(date_window)
        )
        .filter(F.col("log_return").isNotNull())
    )
    tracking_error = F.stddev_samp(F.col("log_return") - F.col("model"))
    return periods.groupBy("account_id").agg(
        F.count("*").alias("n_periods"),
        F.expm1(F.sum("log_return")).alias("live_return"),
        F.expm1(F.sum("model")).alias("model_return"),
        (tracking_error * settings.periods_per_year**0.5).alias("tracking_error"),
    )


def _maximize_growth(holdings: pa.Table, tolerance: float) -> pa.Table:
    """Solve for the candidate symbol weights that maximize one account's total log return.

    Starting from cash, each step moves weight from the held asset with the lowest gradient to the
    asset with the highest (pairwise Frank-Wolfe, with a damped Newton step). The objective is
    concave, so the duality gap (maximum minus weighted gradient) bounds the remaining improvement.
    """
    holdings = holdings.sort_by("symbol")
    histories = holdings["days"].combine_chunks()
    days = histories.flatten()
    dates, date_idx = np.unique(
        days.field("et_date").cast(pa.int32()), return_inverse=True
    )
    simple_returns = days.field("gain").to_numpy()
    if holdings["long_only"][0].as_py():
        simple_returns = np.where(days.field("is_short"), 0.0, simple_returns)

    # Column 0 is cash. Ties resolve to it, so a symbol with all-zero returns gets no weight.
    return_matrix = np.zeros((len(dates), 1 + len(holdings)), order="F")
    return_matrix[date_idx, 1 + histories.value_parent_indices().to_numpy()] = (
        simple_returns
    )
    weights = np.zeros(return_matrix.shape[1])
    weights[0] = 1.0
    while True:
        gross_returns = 1 + return_matrix @ weights
        gradient = (1 / gross_returns) @ return_matrix
        best_idx = gradient.argmax()
        worst_idx = np.where(weights > 0, gradient, np.inf).argmin()
        if not gradient[best_idx] - gradient @ weights > tolerance:
            break
        relative_diff = (
            return_matrix[:, best_idx] - return_matrix[:, worst_idx]
        ) / gross_returns
        slope = relative_diff.sum()
        curvature = relative_diff @ relative_diff
        step = min(slope / (curvature + slope * np.sqrt(curvature)), weights[worst_idx])
        weights[best_idx] += step
        weights[worst_idx] -= step
    return holdings.select(HOLDING_KEY).append_column("weight", pa.array(weights[1:]))


def growth_optimal_weights(
    holdings: DataFrame,
    histories: DataFrame,
    batch_size: int = 64,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Return the positive, unleveraged weights that maximize each account's total log return.

    Each task solves over an account's active set (its currently weighted symbols) plus up to
    ``batch_size`` candidates. For larger accounts, Spark computes the gradient for every symbol
    and adds the top candidates in the next iteration, until the duality gap is within
    ``tolerance``.
    """
    ensure_checkpoint_dir(holdings.sparkSession)
    weight = F.col("weight")
    gradient = F.col("marginal")
    gradient_window = Window.partitionBy("account_id").orderBy(
        gradient.desc(), "symbol"
    )

    pending = holdings.select(
        *HOLDING_KEY,
        "long_only",
        F.lit(0.0).alias("weight"),
        F.lit(0.0).alias("marginal"),
    )
    fitted = pending.select(*HOLDING_KEY, "weight").limit(0)
    while True:
        new_candidates = (
            pending.filter(weight == 0)
            .withColumn("place", F.row_number().over(gradient_window))
            .filter(F.col("place") <= batch_size)
            .drop("place")
        )
        candidates = pending.filter(weight > 0).unionByName(new_candidates)
        solved = (
            salted_join(
                candidates,
                histories,
                ["symbol"],
                "account_id",
                rows_per_slice=HOLDERS_PER_SLICE,
            )
            .select(*HOLDING_KEY, "long_only", "days")
            .groupBy("account_id")
            .applyInArrow(
                lambda table: _maximize_growth(table, tolerance / 10),
                "account_id bigint, symbol string, weight double",
            )
            .filter(weight > 0)
            .checkpoint()
        )
        holding_counts = pending.groupBy("account_id").count()
        fitted = fitted.join(holding_counts, "account_id", "left_anti").unionByName(
            solved
        )

        large_accounts = holding_counts.filter(F.col("count") > batch_size)
        if large_accounts.isEmpty():
            return fitted

        large_portfolios = (
            salted_join(pending, large_accounts, ["account_id"], spread_by="symbol")
            .select(*HOLDING_KEY, "long_only")
            .join(solved, HOLDING_KEY, "left")
            .fillna({"weight": 0.0})
            .checkpoint()
        )
        holding_returns = _daily_holding_returns(large_portfolios, histories)
        gross_returns = holding_returns.groupBy("account_id", "et_date").agg(
            (1 + F.sum(weight * F.col("gain"))).alias("value")
        )
        gradients = (
            holding_returns.join(gross_returns.hint("merge"), ["account_id", "et_date"])
            .groupBy(*large_portfolios.columns)
            .agg(F.sum(F.col("gain") / F.col("value")).alias("marginal"))
        )
        totals = {"best": (F.max, gradient), "current": (F.sum, weight * gradient)}
        pending = (
            with_group_totals(gradients.checkpoint(), ["account_id"], "symbol", totals)
            .filter(F.greatest("best", F.lit(0.0)) - F.col("current") > tolerance)
            .drop(*totals)
            .checkpoint()
        )
        fitted = fitted.checkpoint()


def fit_portfolio_weights(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Fit each account's weights on bars before ``holdout_start`` and evaluate on the holdout.

    Growth is the sum of daily log returns. Compare ``train_growth`` with ``test_growth`` to
    assess overfitting.
    """
    ensure_checkpoint_dir(spark)
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")

    series = compute_reversal_series(
        load_bars(spark, data_dir, settings.lookback_start(as_of), as_of)
    )
    holdings = resolve_account_holdings(accounts, universe, weights).checkpoint()
    histories = collect_symbol_histories(series).checkpoint()
    train_days = F.filter("days", lambda day: day["et_date"] < holdout_start)
    train_histories = histories.withColumn("days", train_days)

    reweighted = (
        holdings.withColumnRenamed("weight", "old_weight")
        .join(growth_optimal_weights(holdings, train_histories), HOLDING_KEY, "left")
        .fillna({"weight": 0.0})
    )
    is_train = F.col("et_date") < holdout_start
    log_return = F.col("portfolio_return")
    growth = (
        daily_portfolio_returns(reweighted, histories)
        .groupBy("account_id")
        .agg(
            F.sum(F.when(is_train, log_return)).alias("train_growth"),
            F.sum(F.when(~is_train, log_return)).alias("test_growth"),
        )
    )
    weight_comparison = reweighted.select(
        *HOLDING_KEY, "old_weight", F.col("weight").alias("new_weight")
    )
    return salted_join(
        weight_comparison, growth, ["account_id"], "symbol", how="left"
    ).fillna(0.0)
