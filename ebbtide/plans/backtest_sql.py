"""DuckDB reference queries used to test the ``backtest`` jobs with their default arguments."""

from ebbtide.functions.columns_sql import COMPOUND_RETURN_SQL, SHARPE_SQL, WIN_RATE_SQL
from ebbtide.operators.portfolio_sql import RESOLVED_WEIGHTS_SQL
from ebbtide.operators.signals_sql import (
    EDGE_GATE_SQL,
    EDGE_GATE_CONDITION_SQL,
    SIGNAL_SERIES_SQL,
)
from ebbtide.sources.landing_sql import PRICE_FILE_BARS_SQL

ACCOUNT_BACKTEST_SQL = f"""
WITH trades AS (
    SELECT account_id, symbol, weight, if(long_only, long_only_return, trade_log_return) AS r
    FROM ({RESOLVED_WEIGHTS_SQL}) JOIN accounts USING (account_id)
    JOIN ({SIGNAL_SERIES_SQL}) USING (symbol)
)
SELECT account_id, symbol, weight, count(*) AS n_bars, edge_holds, count(r) AS n_trades,
    {WIN_RATE_SQL.format("r")} AS win_rate, {COMPOUND_RETURN_SQL.format("r")} AS gross_return,
    {SHARPE_SQL.format("r")} * sqrt(252) AS annual_sharpe,
    bool_or(edge_holds) OVER (PARTITION BY account_id) AS any_pass
FROM trades JOIN ({EDGE_GATE_SQL}) USING (symbol) GROUP BY account_id, symbol, weight, edge_holds
"""

PRICE_FILE_BACKTEST_SQL = f"""
WITH returns AS (
    SELECT symbol, ln(close / lag(close) OVER w) AS log_return,
        if(ln(lag(close) OVER w / lag(close, 2) OVER w) > 0, 1, -1) AS direction,
        row_number() OVER w <= floor(0.75 * count(*) OVER (PARTITION BY symbol)) AS in_sample
    FROM ({PRICE_FILE_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, count(*) AS n_bars, {EDGE_GATE_CONDITION_SQL} AS edge_holds, {WIN_RATE_SQL.format("r")} AS win_rate,
    {COMPOUND_RETURN_SQL.format("r")} AS gross_return,
    {SHARPE_SQL.format("r")} * sqrt(365) AS annual_sharpe
FROM (SELECT *, -direction * log_return AS r FROM returns) GROUP BY symbol
"""
