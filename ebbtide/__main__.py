"""Run a job from the command line. Options are derived from the job function's parameters."""

import argparse
import dataclasses
import inspect
from datetime import date, datetime, time, timezone

from pyspark.sql import SparkSession

from ebbtide.operators import (
    correlation,
    exposure,
    fills,
    launches,
    models,
    performance,
    portfolio,
    rebalance,
    robustness,
    signals,
)
from ebbtide.plans import backtest, intake, replay, report, trading_day
from ebbtide.settings import MARKET_ZONE, Settings
from ebbtide.sources import bars, broker, landing, logs
from ebbtide.streaming import accounts, prices, trading

JOBS = [
    bars.bar_ingest,
    bars.refresh_bars,
    bars.bar_backfill,
    bars.scan_bars,
    bars.bar_coverage,
    bars.bar_quality_audit,
    bars.bar_gaps,
    broker.normalize_positions,
    broker.normalize_orders,
    broker.merge_order_history,
    broker.open_orders,
    broker.recent_orders,
    broker.export_orders_csv,
    landing.scan_ohlc_csv,
    landing.scan_snapshot_log,
    landing.merge_order_exports,
    logs.append_snapshot_log,
    logs.snapshot_capture,
    logs.write_run_log,
    signals.signal_series,
    signals.direction_buckets,
    signals.sample_buckets,
    signals.edge_gate,
    signals.backtest_summary,
    signals.cumulative_returns,
    signals.backtest_curves,
    robustness.strategy_mode_comparison,
    robustness.net_of_fees_backtest,
    robustness.delayed_fill_backtest,
    robustness.flip_rule_backtest,
    robustness.signal_revisions,
    robustness.walk_forward_validation,
    robustness.rolling_edge_monitor,
    robustness.parameter_sweep,
    robustness.horizon_edge,
    robustness.gated_portfolio_holdout,
    robustness.trade_return_quantiles,
    robustness.sharpe_bootstrap,
    models.lag_regression,
    models.walk_forward_regression,
    models.pooled_direction_model,
    correlation.correlated_pairs,
    correlation.correlation_clusters,
    portfolio.weight_violations,
    portfolio.resolve_weights,
    portfolio.portfolio_returns,
    portfolio.portfolio_equity,
    portfolio.portfolio_stats,
    portfolio.portfolio_attribution,
    portfolio.live_vs_backtest,
    portfolio.fit_portfolio_weights,
    launches.session_windows,
    launches.unprocessed_runs,
    launches.missed_sessions,
    rebalance.last_closed_bars,
    rebalance.target_sizes,
    rebalance.rebalance_plan,
    rebalance.intended_orders,
    rebalance.auction_participation,
    rebalance.stale_orders,
    rebalance.decision_table,
    rebalance.run_summary,
    rebalance.order_signal_audit,
    fills.position_ledger,
    fills.position_reconciliation,
    fills.cash_reconciliation,
    fills.average_cost_ledger,
    fills.round_trips,
    fills.mark_to_market_pnl,
    fills.wrong_side_positions,
    fills.execution_quality,
    fills.distinct_traders_approx,
    exposure.position_state,
    exposure.exposure_summary,
    exposure.holdings_breakdown,
    exposure.holdings_risk,
    exposure.snapshot_position_changes,
    exposure.symbol_exposure_history,
    performance.daily_equity,
    performance.daily_pnl,
    performance.drawdown_series,
    performance.drawdown_summary,
    performance.drawdown_episodes,
    performance.return_summary,
    performance.risk_ratios,
    performance.pnl_stats,
    performance.pnl_streaks,
    performance.monthly_account_returns,
    backtest.backtest_run,
    backtest.csv_backtest,
    replay.account_replay,
    intake.daily_order_intake,
    intake.export_order_changes,
    report.account_report,
    report.full_history_report,
    report.report_backfill,
    report.report_table,
    report.report_documents,
    trading_day.rebalance_run,
    trading_day.submission_audit,
    trading_day.daily_workflow,
    prices.stream_signals,
    prices.stream_bar_returns,
    accounts.stream_daily_equity,
    accounts.stream_drawdown_monitor,
    accounts.stream_positions,
    trading.stream_order_dedup,
    trading.stream_rebalance,
    trading.stream_launch_orders,
]

# Streams keep state for every key they have seen, which would not fit on the heap.
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp. Without an offset, assume New York time, not system time."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=MARKET_ZONE)


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build one subcommand per job. Unlike in the library, dates and times default to ``now``."""
    local_now = now.astimezone(MARKET_ZONE)
    time_defaults = {
        "run_time": now,
        "as_of": local_now.date(),
        "report_time": local_now.time(),
    }
    converters = {date: date.fromisoformat, time: time.fromisoformat, datetime: instant}
    converters |= {int: int, float: float}

    parser = argparse.ArgumentParser(prog="ebbtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save-to", help="write the result to this new folder as Parquet"
        )
        for name, param in list(inspect.signature(job).parameters.items())[1:]:
            flag = f"--{name.replace('_', '-')}"
            default = time_defaults.get(name, param.default)
            if name == "settings":
                group = subparser.add_argument_group("strategy settings")
                for field in dataclasses.fields(Settings):
                    flag = f"--{field.name.replace('_', '-')}"
                    group.add_argument(flag, type=field.type, default=field.default)
            elif default is inspect.Parameter.empty:
                subparser.add_argument(flag, required=True)
            elif isinstance(default, bool):
                subparser.add_argument(flag, action="store_true")
            elif isinstance(default, tuple):
                subparser.add_argument(
                    flag, type=type(default[0]), nargs="+", default=default
                )
            else:
                subparser.add_argument(
                    flag, type=converters.get(type(default)), default=default
                )
    return parser


def main(argv: list[str] | None = None) -> None:
    options = vars(
        build_parser(datetime.now(timezone.utc).replace(microsecond=0)).parse_args(argv)
    )
    job = options.pop("job")
    save_to = options.pop("save_to")
    if "settings" in inspect.signature(job).parameters:
        kwargs = {
            field.name: options.pop(field.name)
            for field in dataclasses.fields(Settings)
        }
        options["settings"] = Settings(**kwargs)

    spark = (
        SparkSession.builder.appName(f"ebbtide {job.__name__}")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE_PROVIDER
        )
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    result = job(spark, **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
