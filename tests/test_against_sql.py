"""Test each job against its reference SQL query on realistic and edge-case datasets."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from ebbtide.operators import (
    correlation,
    correlation_sql,
    exposure,
    exposure_sql,
    fills,
    fills_sql,
    launches,
    launches_sql,
    models,
    models_sql,
    performance,
    performance_sql,
    portfolio,
    portfolio_sql,
    rebalance,
    rebalance_sql,
    robustness,
    robustness_sql,
    signals,
    signals_sql,
)
from ebbtide.plans import (
    backtest,
    backtest_sql,
    report,
    report_sql,
    trading_day,
    trading_day_sql,
)
from ebbtide.sources import (
    bars,
    bars_sql,
    broker,
    broker_sql,
    landing,
    landing_sql,
    logs,
    logs_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    bars.bar_ingest: bars_sql.CLEAN_BARS_SQL,
    bars.scan_bars: bars_sql.LISTED_BARS_SQL,
    bars.bar_coverage: bars_sql.BAR_COVERAGE_SQL,
    bars.bar_quality_audit: bars_sql.BAR_QUALITY_SQL,
    bars.bar_gaps: bars_sql.BAR_GAPS_SQL,
    broker.normalize_positions: broker_sql.POSITIONS_SQL,
    broker.normalize_orders: broker_sql.ORDER_VERSIONS_SQL,
    broker.merge_order_history: broker_sql.ORDER_HISTORY_SQL,
    broker.open_orders: broker_sql.OPEN_ORDERS_SQL,
    broker.recent_orders: broker_sql.RECENT_ORDERS_SQL,
    broker.export_orders_csv: broker_sql.ORDER_EXPORT_SQL,
    landing.scan_ohlc_csv: landing_sql.PRICE_FILE_BARS_SQL,
    logs.append_snapshot_log: logs_sql.LOGGED_SNAPSHOTS_SQL,
    logs.snapshot_capture: logs_sql.CAPTURED_SNAPSHOTS_SQL,
    logs.write_run_log: logs_sql.RUN_MARKERS_SQL,
    signals.signal_series: signals_sql.SIGNAL_SERIES_SQL,
    signals.direction_buckets: signals_sql.DIRECTION_BUCKETS_SQL,
    signals.sample_buckets: signals_sql.SAMPLE_BUCKETS_SQL,
    signals.edge_gate: signals_sql.EDGE_GATE_SQL,
    signals.backtest_summary: signals_sql.BACKTEST_SUMMARY_SQL,
    signals.cumulative_returns: signals_sql.CUMULATIVE_RETURNS_SQL,
    signals.backtest_curves: signals_sql.PRICE_CURVES_SQL,
    robustness.strategy_mode_comparison: robustness_sql.STRATEGY_MODES_SQL,
    robustness.net_of_fees_backtest: robustness_sql.NET_OF_FEES_SQL,
    robustness.delayed_fill_backtest: robustness_sql.DELAYED_FILLS_SQL,
    robustness.flip_rule_backtest: robustness_sql.FLIP_RULE_SQL,
    robustness.signal_revisions: robustness_sql.SIGNAL_REVISIONS_SQL,
    robustness.walk_forward_validation: robustness_sql.WALK_FORWARD_VALIDATION_SQL,
    robustness.rolling_edge_monitor: robustness_sql.ROLLING_EDGE_SQL,
    robustness.parameter_sweep: robustness_sql.PARAMETER_SWEEP_SQL,
    robustness.horizon_edge: robustness_sql.HORIZON_EDGE_SQL,
    robustness.gated_portfolio_holdout: robustness_sql.GATED_HOLDOUT_SQL,
    models.lag_regression: models_sql.LAG_REGRESSION_SQL,
    models.walk_forward_regression: models_sql.WALK_FORWARD_REGRESSION_SQL,
    correlation.correlated_pairs: correlation_sql.CORRELATED_PAIRS_SQL,
    correlation.correlation_clusters: correlation_sql.CORRELATION_CLUSTERS_SQL,
    portfolio.weight_violations: portfolio_sql.WEIGHT_VIOLATIONS_SQL,
    portfolio.resolve_weights: portfolio_sql.RESOLVED_WEIGHTS_SQL,
    portfolio.portfolio_returns: portfolio_sql.PORTFOLIO_RETURNS_SQL,
    portfolio.portfolio_equity: portfolio_sql.PORTFOLIO_EQUITY_SQL,
    portfolio.portfolio_stats: portfolio_sql.PORTFOLIO_STATS_SQL,
    portfolio.portfolio_attribution: portfolio_sql.PORTFOLIO_ATTRIBUTION_SQL,
    portfolio.live_vs_backtest: portfolio_sql.LIVE_VS_BACKTEST_SQL,
    launches.session_windows: launches_sql.SESSION_WINDOWS_SQL,
    launches.unprocessed_runs: launches_sql.UNPROCESSED_RUNS_SQL,
    launches.missed_sessions: launches_sql.MISSED_SESSIONS_SQL,
    rebalance.last_closed_bars: rebalance_sql.LAST_CLOSED_BARS_SQL,
    rebalance.target_sizes: rebalance_sql.TARGET_SIZES_SQL,
    rebalance.rebalance_plan: rebalance_sql.REBALANCE_PLAN_SQL,
    rebalance.intended_orders: rebalance_sql.INTENDED_ORDERS_SQL,
    rebalance.auction_participation: rebalance_sql.AUCTION_PARTICIPATION_SQL,
    rebalance.stale_orders: rebalance_sql.STALE_ORDERS_SQL,
    rebalance.decision_table: rebalance_sql.DECISION_TABLE_SQL,
    rebalance.order_signal_audit: rebalance_sql.ORDER_SIGNAL_AUDIT_SQL,
    fills.position_ledger: fills_sql.POSITION_LEDGER_SQL,
    fills.position_reconciliation: fills_sql.POSITION_RECONCILIATION_SQL,
    fills.cash_reconciliation: fills_sql.CASH_RECONCILIATION_SQL,
    fills.mark_to_market_pnl: fills_sql.MARK_TO_MARKET_SQL,
    fills.wrong_side_positions: fills_sql.WRONG_SIDE_SPELLS_SQL,
    fills.execution_quality: fills_sql.EXECUTION_QUALITY_SQL,
    exposure.position_state: exposure_sql.POSITION_STATE_SQL,
    exposure.exposure_summary: exposure_sql.EXPOSURE_SUMMARY_SQL,
    exposure.holdings_breakdown: exposure_sql.HOLDINGS_BREAKDOWN_SQL,
    exposure.holdings_risk: exposure_sql.HOLDINGS_RISK_SQL,
    exposure.snapshot_position_changes: exposure_sql.POSITION_CHANGES_SQL,
    exposure.symbol_exposure_history: exposure_sql.SYMBOL_EXPOSURE_SQL,
    performance.daily_equity: performance_sql.DAILY_EQUITY_SQL,
    performance.daily_pnl: performance_sql.DAILY_PNL_SQL,
    performance.drawdown_series: performance_sql.DRAWDOWN_SERIES_SQL,
    performance.drawdown_summary: performance_sql.DRAWDOWN_SUMMARY_SQL,
    performance.drawdown_episodes: performance_sql.DRAWDOWN_EPISODES_SQL,
    performance.return_summary: performance_sql.RETURN_SUMMARY_SQL,
    performance.risk_ratios: performance_sql.RISK_RATIOS_SQL,
    performance.pnl_stats: performance_sql.PNL_STATS_SQL,
    performance.pnl_streaks: performance_sql.PNL_STREAKS_SQL,
    performance.monthly_account_returns: performance_sql.MONTHLY_RETURNS_SQL,
    backtest.backtest_run: backtest_sql.ACCOUNT_BACKTEST_SQL,
    backtest.csv_backtest: backtest_sql.PRICE_FILE_BACKTEST_SQL,
    report.account_report: report_sql.ACCOUNT_REPORT_SQL,
    report.report_table: report_sql.REPORT_TABLE_SQL,
    trading_day.rebalance_run: trading_day_sql.REBALANCE_RUN_SQL,
    trading_day.submission_audit: trading_day_sql.SUBMISSION_AUDIT_SQL,
}

# Looser tolerances for monetary amounts computed as small differences between large sums.
TOLERANCES = {
    portfolio.portfolio_attribution: 1e-6,
    fills.mark_to_market_pnl: 1e-6,
    fills.wrong_side_positions: 1e-6,
    fills.cash_reconciliation: 1e-4,
    exposure.holdings_risk: 1e-6,
}

# Physical operators that do not scale: joins without a join key and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle.

    Yield a dict of futures keyed by (job, dataset name). Each resolves to the physical plans of
    the job's result and of every DataFrame it checkpointed or wrote.
    """
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    thread_state = threading.local()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget

    def record_plan(df):
        thread_state.plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    def compare(job, tables):
        thread_state.plans = []
        result = record_plan(job(spark, data_dirs[tables]))
        assert_matches_sql(
            result, SQL_BY_JOB[job], data_dirs[tables], TOLERANCES.get(job, 1e-9)
        )
        return "".join(thread_state.plans)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        patch.setattr(
            dataframe_cls, "write", property(lambda df: original_write(record_plan(df)))
        )
        pool = ThreadPoolExecutor(max_workers=4)
        yield {
            (case["job"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(comparisons, job, tables):
    plans = comparisons[job, tables].result()

    assert "FileScan" in plans
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []
