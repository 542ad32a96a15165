"""End-to-end backtest jobs for account configurations and for CSV price files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.skew import salted_join, with_group_totals
from ebbtide.functions.statistics import mean_reversion_metrics, trade_metrics
from ebbtide.operators.portfolio import (
    HOLDING_KEY,
    resolve_account_holdings,
    compound_equity,
    daily_portfolio_returns,
    score_portfolios,
    find_settings_violations,
    collect_symbol_histories,
)
from ebbtide.operators.signals import (
    aggregate_returns_by_sample,
    compute_cumulative_returns,
    compute_reversal_series,
    split_by_time,
)
from ebbtide.settings import AS_OF, Settings
from ebbtide.sources.bars import load_bars
from ebbtide.sources.landing import scan_ohlc_csv
from ebbtide.sources.schemas import ACCOUNTS_SCHEMA, UNIVERSE_SCHEMA, WEIGHTS_SCHEMA
from ebbtide.sources.storage import ensure_checkpoint_dir, new_output_dir


def backtest_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backtest every account over the lookback before ``as_of`` and return per-symbol scores.

    Each table below is written to ``<output_dir>/<table>/as_of=<date>``, so a rerun overwrites only
    its own date partition.

    - ``rejected_accounts``: accounts with invalid settings, and the rules they violate
    - ``symbols_without_bars``: universe symbols with no bars to backtest
    - ``sample_buckets`` and ``symbol_curves``: aggregated and cumulative returns per symbol
    - ``portfolio_curves`` and ``portfolio_stats``: weighted portfolio results per account
    - ``symbol_scores``: the edge gate result and scores per account and symbol

    Scores depend on the account's mode (long-short or long-only); the edge gate does not. The gate
    is informational only: symbols that fail it are still scored and remain in the portfolio.
    """
    output_dir = output_dir or new_output_dir(spark, "backtest_run")
    ensure_checkpoint_dir(spark)
    accounts = spark.read.schema(ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )
    universe = spark.read.schema(UNIVERSE_SCHEMA).parquet(
        f"{data_dir}/universe.parquet"
    )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{data_dir}/weights.parquet")

    rejected = find_settings_violations(accounts, universe, weights)
    rejected.write.mode("overwrite").parquet(
        f"{output_dir}/rejected_accounts/as_of={as_of}"
    )
    holdings = resolve_account_holdings(accounts, universe, weights).checkpoint()

    # Compute each symbol once, regardless of how many accounts hold it. Caching keeps the series
    # partitioned by symbol for the four outputs derived from it.
    bars = load_bars(
        spark, data_dir, settings.lookback_start(as_of), as_of, symbols=holdings
    )
    series = compute_reversal_series(bars).persist()
    try:
        buckets = aggregate_returns_by_sample(series, settings.in_sample_share)
        buckets.write.mode("overwrite").parquet(
            f"{output_dir}/sample_buckets/as_of={as_of}"
        )

        curves = compute_cumulative_returns(series, settings.in_sample_share)
        curves.write.mode("overwrite").parquet(
            f"{output_dir}/symbol_curves/as_of={as_of}"
        )

        returns = daily_portfolio_returns(holdings, collect_symbol_histories(series))
        equity = compound_equity(returns, settings.starting_capital)
        equity_dir = f"{output_dir}/portfolio_curves/as_of={as_of}"
        equity.write.mode("overwrite").parquet(equity_dir)

        long_only_return = F.when(F.col("long_only"), F.col("long_only_return"))
        trade_return = long_only_return.otherwise(F.col("trade_log_return"))
        scores_by_mode = (
            split_by_time(series, settings.in_sample_share)
            .withColumn("long_only", F.explode(F.lit([False, True])))
            .groupBy("symbol", "long_only")
            .agg(
                F.count("*").alias("n_bars"),
                *mean_reversion_metrics(F.col("in_sample")),
                *trade_metrics(trade_return, settings.periods_per_year),
            )
        )
        scored_holdings = salted_join(
            holdings, scores_by_mode, ["symbol", "long_only"], "account_id", how="left"
        ).checkpoint()
    finally:
        series.unpersist()

    equity = spark.read.schema(equity.schema).parquet(equity_dir)
    stats = score_portfolios(equity, settings.periods_per_year)
    stats.write.mode("overwrite").parquet(f"{output_dir}/portfolio_stats/as_of={as_of}")

    without_bars = scored_holdings.filter(F.col("n_bars").isNull()).select(
        *HOLDING_KEY, "weight"
    )
    without_bars.write.mode("overwrite").parquet(
        f"{output_dir}/symbols_without_bars/as_of={as_of}"
    )

    scores = with_group_totals(
        scored_holdings.filter(F.col("n_bars").isNotNull()),
        keys=["account_id"],
        spread_by="symbol",
        totals={"any_pass": (F.max, F.col("edge_holds"))},
    ).select(
        *HOLDING_KEY,
        "weight",
        "n_bars",
        "edge_holds",
        "n_trades",
        "win_rate",
        "gross_return",
        "annual_sharpe",
        "any_pass",
    )
    scores.write.mode("overwrite").parquet(f"{output_dir}/symbol_scores/as_of={as_of}")
    return spark.read.schema(scores.schema).parquet(
        f"{output_dir}/symbol_scores/as_of={as_of}"
    )


def csv_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods_per_year: int = 365,
    in_sample_share: float = 0.75,
) -> DataFrame:
    """Backtest CSV price files and return the edge gate result and metrics for each symbol.

    ``data_dir`` contains either the CSV files or the ``landing_files`` table. Invalid lines are
    written to ``rejected_price_lines`` and cumulative returns to ``price_file_curves``. The default
    annualization assumes a market that trades every day. Unlike in the account backtest, the
    in-sample/out-of-sample split covers all bars, including the first two.
    """
    output_dir = output_dir or new_output_dir(spark, "csv_backtest")
    bars = scan_ohlc_csv(spark, data_dir, output_dir).withColumnRenamed(
        "bar_date", "et_date"
    )

    date_window = Window.partitionBy("symbol").orderBy("et_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_in_sample = F.floor(F.count("*").over(full_window) * in_sample_share)
    curves = compute_reversal_series(bars).select(
        "symbol",
        F.col("et_date").alias("bar_date"),
        "log_return",
        "direction",
        "trade_log_return",
        F.sum("trade_log_return").over(running_window).alias("cum_log_return"),
        (F.row_number().over(date_window) <= n_in_sample).alias("in_sample"),
    )
    curves.write.mode("overwrite").parquet(f"{output_dir}/price_file_curves")

    return (
        spark.read.schema(curves.schema)
        .parquet(f"{output_dir}/price_file_curves")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            *mean_reversion_metrics(F.col("in_sample")),
            *trade_metrics(F.col("trade_log_return"), periods_per_year),
        )
        .select(
            "symbol",
            "n_bars",
            "edge_holds",
            "win_rate",
            "gross_return",
            "annual_sharpe",
        )
    )
