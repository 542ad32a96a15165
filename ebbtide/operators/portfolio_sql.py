"""DuckDB reference queries for parity tests of the ``portfolio`` jobs with default arguments."""

from ebbtide.functions.columns_sql import SHARPE_SQL
from ebbtide.operators.performance_sql import DAILY_PNL_SQL
from ebbtide.operators.signals_sql import SIGNAL_SERIES_SQL

WEIGHT_ENTRIES_SQL = """
SELECT account_id, symbol, weight FROM weights SEMI JOIN accounts USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id, symbol ORDER BY seq DESC) = 1
"""

WEIGHT_VIOLATIONS_SQL = f"""
WITH entries AS ({WEIGHT_ENTRIES_SQL})
SELECT account_id, 'empty_universe' AS violation, NULL::VARCHAR AS symbol, NULL::DOUBLE AS total
FROM accounts ANTI JOIN universe USING (account_id)
UNION ALL
SELECT account_id, 'unknown_symbol', min(symbol), NULL
FROM entries ANTI JOIN universe USING (account_id, symbol) GROUP BY account_id
UNION ALL
SELECT account_id, 'bad_weight', min(symbol), NULL
FROM entries WHERE weight IS NULL OR weight < 0 OR NOT isfinite(weight) GROUP BY account_id
UNION ALL
SELECT account_id, 'sum_above_one', NULL, sum(weight)
FROM entries WHERE isfinite(weight) GROUP BY account_id HAVING sum(weight) > 1 + 1e-9
"""

RESOLVED_WEIGHTS_SQL = f"""
WITH listed AS (
    SELECT DISTINCT account_id, symbol, count(*) OVER (PARTITION BY account_id) AS n
    FROM universe SEMI JOIN accounts USING (account_id)
    ANTI JOIN ({WEIGHT_VIOLATIONS_SQL}) USING (account_id)
), origins AS (
    SELECT *, CASE WHEN account_id NOT IN (SELECT account_id FROM weights) THEN 'equal'
                   WHEN weight IS NULL THEN 'none' ELSE 'given' END AS origin
    FROM listed LEFT JOIN ({WEIGHT_ENTRIES_SQL}) USING (account_id, symbol)
)
SELECT account_id, symbol, if(origin = 'equal', 1 / n, coalesce(weight, 0)) AS weight, origin
FROM origins
"""

HOLDING_DAYS_SQL = f"""
SELECT account_id, symbol, et_date,
    weight * (exp(coalesce(if(long_only, long_only_return, trade_log_return), 0)) - 1) AS gain
FROM ({RESOLVED_WEIGHTS_SQL}) JOIN accounts USING (account_id)
JOIN ({SIGNAL_SERIES_SQL}) USING (symbol) WHERE weight > 0
"""

PORTFOLIO_RETURNS_SQL = f"""
SELECT account_id, et_date, ln(1 + sum(gain)) AS portfolio_return
FROM ({HOLDING_DAYS_SQL}) GROUP BY account_id, et_date
"""

PORTFOLIO_EQUITY_SQL = f"""
SELECT *,
    50000 * exp(sum(portfolio_return) OVER (PARTITION BY account_id ORDER BY et_date)) AS equity
FROM ({PORTFOLIO_RETURNS_SQL})
"""

PORTFOLIO_STATS_SQL = f"""
SELECT account_id, count(*) AS n_days, avg((portfolio_return > 1e-12)::INT) AS win_rate,
    exp(sum(portfolio_return)) - 1 AS gross_return,
    {SHARPE_SQL.format("portfolio_return")} AS daily_sharpe,
    daily_sharpe * sqrt(252) AS annual_sharpe
FROM ({PORTFOLIO_RETURNS_SQL}) GROUP BY account_id
"""

PORTFOLIO_ATTRIBUTION_SQL = f"""
WITH openings AS (
    SELECT account_id, et_date,
        lag(equity, 1, 50000) OVER (PARTITION BY account_id ORDER BY et_date) AS opening
    FROM ({PORTFOLIO_EQUITY_SQL})
), earnings AS (
    SELECT account_id, symbol, gain * opening AS earned
    FROM ({HOLDING_DAYS_SQL}) JOIN openings USING (account_id, et_date)
)
SELECT account_id, symbol, weight, count(earned) AS n_days, coalesce(sum(earned), 0) AS pnl
FROM ({RESOLVED_WEIGHTS_SQL}) LEFT JOIN earnings USING (account_id, symbol)
WHERE weight > 0 GROUP BY account_id, symbol, weight
"""

LIVE_VS_BACKTEST_SQL = f"""
WITH model AS ({PORTFOLIO_RETURNS_SQL}), periods AS (
    SELECT live.account_id, live.et_date, log_return, coalesce(sum(portfolio_return), 0) AS expected
    FROM ({DAILY_PNL_SQL}) AS live
    LEFT JOIN model ON model.account_id = live.account_id
        AND model.et_date > prev_date AND model.et_date <= live.et_date
    WHERE log_return IS NOT NULL AND live.et_date < DATE '2026-03-31'
        AND live.account_id IN (SELECT account_id FROM model)
    GROUP BY 1, 2, 3
)
SELECT account_id, count(*) AS n_periods, exp(sum(log_return)) - 1 AS live_return,
    exp(sum(expected)) - 1 AS model_return,
    stddev_samp(log_return - expected) * sqrt(252) AS tracking_error
FROM periods GROUP BY account_id
"""
