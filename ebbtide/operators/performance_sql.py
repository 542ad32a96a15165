"""DuckDB reference queries for testing the ``performance`` jobs with their default arguments."""

from ebbtide.functions.columns_sql import SHARPE_SQL

DAILY_EQUITY_SQL = """
SELECT account_id, et_date, seq, label, account.equity AS equity
FROM snapshots WHERE isfinite(account.equity)
QUALIFY row_number() OVER (
    PARTITION BY account_id, et_date
    ORDER BY CASE WHEN label = 'post' THEN seq END DESC NULLS LAST, seq
) = 1
"""

DAILY_PNL_SQL = f"""
WITH steps AS (
    SELECT *, lag(et_date) OVER w AS prev_date, lag(equity) OVER w AS previous
    FROM ({DAILY_EQUITY_SQL}) WINDOW w AS (PARTITION BY account_id ORDER BY et_date)
)
SELECT account_id, et_date, prev_date, equity, equity - previous AS pnl,
    CASE WHEN equity > 0 AND previous > 0 THEN ln(equity / previous) END AS log_return
FROM steps WHERE prev_date IS NOT NULL
"""

READING_SPANS_SQL = f"""
SELECT account_id, count(*) AS trading_days,
    if(count(*) = 1, 1, max(et_date) - min(et_date)) AS calendar_days
FROM ({DAILY_EQUITY_SQL}) GROUP BY account_id
"""

READING_PEAKS_SQL = f"""
SELECT *, greatest(50000, max(equity) OVER (PARTITION BY account_id ORDER BY et_date)) AS peak
FROM ({DAILY_EQUITY_SQL})
"""

DRAWDOWN_SERIES_SQL = f"""
WITH readings AS ({DAILY_EQUITY_SQL}), points AS (
    SELECT account_id, et_date, equity, false AS is_current FROM readings
    UNION ALL
    SELECT account_id, DATE '2026-03-31', equity, true FROM accounts
    WHERE isfinite(equity)
        AND account_id NOT IN (SELECT account_id FROM readings WHERE et_date >= DATE '2026-03-31')
)
SELECT *, greatest(50000, max(equity) OVER (PARTITION BY account_id ORDER BY et_date))
    AS high_water, (equity / high_water - 1) * 100 AS drawdown_pct
FROM points
"""

RETURN_SUMMARY_SQL = f"""
SELECT account_id, equity, equity - 50000 AS total_pnl,
    (equity / 50000 - 1) * 100 AS total_return_pct, trading_days, calendar_days,
    CASE WHEN calendar_days >= 30 AND equity >= 0
         THEN ((equity / 50000) ** (365.25 / calendar_days) - 1) * 100 END AS annual_return_pct
FROM accounts JOIN ({READING_SPANS_SQL}) USING (account_id) WHERE isfinite(equity)
"""

DRAWDOWN_SUMMARY_SQL = f"""
WITH worst AS (
    SELECT account_id, max(peak) AS peak, min((equity / peak - 1) * 100) AS max_drawdown_pct
    FROM ({READING_PEAKS_SQL}) GROUP BY account_id
)
SELECT account_id, greatest(peak, equity) AS high_water, max_drawdown_pct,
    CASE WHEN max_drawdown_pct < -1e-12 THEN annual_return_pct / abs(max_drawdown_pct) END AS calmar
FROM ({RETURN_SUMMARY_SQL}) JOIN worst USING (account_id)
"""

RISK_RATIOS_SQL = f"""
WITH moments AS (
    SELECT account_id, count(log_return) AS n_returns,
        n_returns >= 2 AND calendar_days >= 30 AS enough, avg(log_return) AS mean,
        {SHARPE_SQL.format("log_return")} AS sharpe,
        stddev_samp(log_return) FILTER (log_return < 0) AS downside
    FROM ({READING_SPANS_SQL}) LEFT JOIN ({DAILY_PNL_SQL}) USING (account_id)
    GROUP BY account_id, calendar_days
)
SELECT account_id, n_returns, CASE WHEN enough THEN sharpe END AS daily_sharpe,
    daily_sharpe * sqrt(252) AS annual_sharpe,
    CASE WHEN enough THEN if(downside > 1e-12, mean / downside * sqrt(252), 0) END AS sortino
FROM moments
"""

PNL_STATS_SQL = f"""
WITH figures AS (
    SELECT account_id, count(pnl) AS n_days, coalesce(100 * avg((pnl > 0)::INT), 0) AS win_rate_pct,
        coalesce(avg(pnl) FILTER (pnl > 0), 0) AS avg_win,
        coalesce(avg(pnl) FILTER (pnl < 0), 0) AS avg_loss,
        coalesce(max(pnl), 0) AS largest_win, coalesce(min(pnl), 0) AS largest_loss,
        coalesce(avg(pnl), 0) AS expectancy,
        coalesce(sum(pnl) FILTER (pnl > 0), 0) AS won,
        coalesce(-sum(pnl) FILTER (pnl < 0), 0) AS lost
    FROM ({READING_SPANS_SQL}) LEFT JOIN ({DAILY_PNL_SQL}) USING (account_id) GROUP BY account_id
)
SELECT * EXCLUDE (won, lost),
    if(lost > 1e-12, won / lost, if(won > 0, 'inf'::DOUBLE, 0)) AS profit_factor,
    if(-avg_loss > 1e-12, avg_win / -avg_loss, if(won > 0, 'inf'::DOUBLE, 0)) AS win_loss_ratio
FROM figures
"""

PNL_STREAKS_SQL = f"""
WITH days AS (
    SELECT account_id, et_date, sign(pnl) AS result,
        row_number() OVER (PARTITION BY account_id ORDER BY et_date)
        - row_number() OVER (PARTITION BY account_id, sign(pnl) ORDER BY et_date) AS island
    FROM ({DAILY_PNL_SQL})
), streaks AS (
    SELECT account_id, result * count(*) AS streak, max(et_date) AS last_date
    FROM days GROUP BY account_id, result, island
)
SELECT account_id, greatest(max(streak), 0) AS max_win_streak,
    greatest(-min(streak), 0) AS max_loss_streak,
    coalesce(arg_max(streak, last_date), 0) AS current_streak
FROM ({READING_SPANS_SQL}) LEFT JOIN streaks USING (account_id) GROUP BY account_id
"""

DRAWDOWN_EPISODES_SQL = f"""
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY et_date)
        - row_number() OVER (PARTITION BY account_id, equity < peak ORDER BY et_date) AS island
    FROM ({READING_PEAKS_SQL})
), episodes AS (
    SELECT account_id, peak, min(et_date) AS start_date, max(et_date) AS end_date,
        first(et_date ORDER BY equity, et_date) AS trough_date, count(*) AS n_readings,
        min(equity) AS lowest
    FROM days WHERE equity < peak GROUP BY account_id, peak, island
)
SELECT account_id, start_date, trough_date,
    (SELECT min(et_date) FROM days WHERE account_id = episodes.account_id AND et_date > end_date)
        AS recovery_date,
    n_readings, peak, (lowest / peak - 1) * 100 AS depth_pct
FROM episodes
"""

MONTHLY_RETURNS_SQL = f"""
WITH ends AS (
    SELECT account_id, date_trunc('month', et_date)::DATE AS month_start, count(*) AS n_readings,
        arg_max(equity, et_date) AS end_equity
    FROM ({DAILY_EQUITY_SQL}) GROUP BY ALL
), months AS (
    SELECT *, CASE WHEN start_equity > 0 THEN end_equity / start_equity END AS growth
    FROM (
        SELECT *, lag(end_equity, 1, 50000) OVER (PARTITION BY account_id ORDER BY month_start)
            AS start_equity
        FROM ends
    )
)
SELECT account_id, month_start, n_readings, start_equity, end_equity,
    (growth - 1) * 100 AS return_pct,
    CASE WHEN growth IS NOT NULL
         THEN rank() OVER (PARTITION BY month_start ORDER BY growth DESC NULLS LAST)
    END AS month_rank
FROM months
"""
