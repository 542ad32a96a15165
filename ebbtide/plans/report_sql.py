"""DuckDB reference queries used to test the default output of the ``report`` jobs."""

from ebbtide.functions.columns_sql import ROUNDED_ABS_SQL
from ebbtide.operators.exposure_sql import EXPOSURE_SUMMARY_SQL
from ebbtide.operators.performance_sql import (
    DRAWDOWN_SUMMARY_SQL,
    PNL_STATS_SQL,
    PNL_STREAKS_SQL,
    RETURN_SUMMARY_SQL,
    RISK_RATIOS_SQL,
)

ACCOUNT_REPORT_SQL = f"""
SELECT returns.*, high_water, max_drawdown_pct, calmar, annual_sharpe, sortino, win_rate_pct,
    profit_factor, expectancy, max_win_streak, max_loss_streak, current_streak, position_text
FROM ({RETURN_SUMMARY_SQL}) AS returns
JOIN ({DRAWDOWN_SUMMARY_SQL}) USING (account_id) JOIN ({RISK_RATIOS_SQL}) USING (account_id)
JOIN ({PNL_STATS_SQL}) USING (account_id) JOIN ({PNL_STREAKS_SQL}) USING (account_id)
JOIN ({EXPOSURE_SUMMARY_SQL}) USING (account_id)
"""

REPORT_TABLE_SQL = f"""
WITH report AS ({ACCOUNT_REPORT_SQL}),
formats (section, metric, plus, decimals, pattern) AS (
    VALUES ('account', 'equity', '', 2, '${{:,.2f}}'),
        ('account', 'high_water', '', 2, '${{:,.2f}}'),
        ('account', 'total_return_pct', '+', 2, '{{:.2f}}%'),
        ('account', 'annual_return_pct', '+', 2, '{{:.2f}}%'),
        ('risk', 'annual_sharpe', '', 4, '{{:.4f}}'),
        ('risk', 'sortino', '', 4, '{{:.4f}}'),
        ('risk', 'calmar', '', 2, '{{:.2f}}'),
        ('risk', 'max_drawdown_pct', '', 2, '{{:.2f}}%'),
        ('trades', 'win_rate_pct', '', 1, '{{:.1f}}%'),
        ('trades', 'profit_factor', '', 2, '{{:.2f}}'),
        ('trades', 'expectancy', '+', 2, '${{:,.2f}}')
), figures AS (
    SELECT account_id, metric, value FROM report UNPIVOT INCLUDE NULLS (value FOR metric IN (
        equity, high_water, total_return_pct, annual_return_pct, annual_sharpe, sortino, calmar,
        max_drawdown_pct, win_rate_pct, profit_factor, expectancy
    ))
)
SELECT account_id, section, metric,
    coalesce(
        if(round(value, 8) < 0, '-', plus)
        || format(pattern, {ROUNDED_ABS_SQL.format("value", "decimals")}),
        'N/A (need >=30 days)'
    ) AS value_text
FROM figures JOIN formats USING (metric)
UNION ALL
SELECT account_id, 'streaks', 'current_streak',
    CASE WHEN current_streak > 0 THEN current_streak || ' win(s)'
         WHEN current_streak < 0 THEN -current_streak || ' loss(es)' ELSE '—' END
FROM report
"""
