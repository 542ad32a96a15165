"""DuckDB reference queries used to test the ``signals`` jobs with default parameters."""

from ebbtide.functions.columns_sql import (
    COMPOUND_RETURN_SQL,
    IS_MEAN_REVERTING_SQL,
    SHARPE_SQL,
    WIN_RATE_SQL,
)
from ebbtide.sources.bars_sql import LOOKBACK_BARS_SQL

SIGNAL_SERIES_SQL = f"""
WITH returns AS (
    SELECT symbol, et_date, close,
        ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY et_date)) AS log_return
    FROM ({LOOKBACK_BARS_SQL})
), lagged AS (
    SELECT *, lag(log_return) OVER (PARTITION BY symbol ORDER BY et_date) AS lag_return
    FROM returns
)
SELECT *, if(lag_return > 0, 1, -1) AS direction, -direction AS signal,
    signal * log_return + 0 AS trade_log_return, greatest(signal, 0) AS long_only_signal,
    long_only_signal * log_return + 0 AS long_only_return
FROM lagged
"""

LAGGED_ROWS_SQL = f"SELECT * FROM ({SIGNAL_SERIES_SQL}) WHERE lag_return IS NOT NULL"

TIME_SPLIT_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY et_date)
    <= floor(0.75 * count(*) OVER (PARTITION BY symbol)) AS in_sample
FROM ({LAGGED_ROWS_SQL})
"""

EDGE_GATE_CONDITION_SQL = f"({IS_MEAN_REVERTING_SQL.format('in_sample')} AND {IS_MEAN_REVERTING_SQL.format('NOT in_sample')})"

DIRECTION_BUCKETS_SQL = f"""
SELECT symbol, direction, count(log_return) AS n, coalesce(sum(log_return), 0) AS sum_return,
    avg(log_return) AS mean_return
FROM ({SIGNAL_SERIES_SQL}) GROUP BY ALL
"""

SAMPLE_BUCKETS_SQL = f"""
SELECT symbol, sample_name, direction, count(*) AS n, sum(log_return) AS sum_return,
    avg(log_return) AS mean_return
FROM (SELECT *, unnest([if(in_sample, 'in', 'out'), 'full']) AS sample_name FROM ({TIME_SPLIT_SQL}))
GROUP BY ALL
"""

EDGE_GATE_SQL = f"""
SELECT symbol, count(*) FILTER (in_sample) AS n_in, count(*) FILTER (NOT in_sample) AS n_out,
    min(et_date) FILTER (NOT in_sample) AS first_out_date,
    avg(log_return) FILTER (in_sample AND direction = -1) AS in_down_mean,
    avg(log_return) FILTER (in_sample AND direction = 1) AS in_up_mean,
    avg(log_return) FILTER (NOT in_sample AND direction = -1) AS out_down_mean,
    avg(log_return) FILTER (NOT in_sample AND direction = 1) AS out_up_mean,
    {EDGE_GATE_CONDITION_SQL} AS edge_holds
FROM (SELECT DISTINCT symbol FROM ({LOOKBACK_BARS_SQL}))
LEFT JOIN ({TIME_SPLIT_SQL}) USING (symbol)
GROUP BY symbol
"""

BACKTEST_SUMMARY_SQL = f"""
WITH scores AS (
    SELECT symbol, count(trade_log_return) AS n_trades,
        {WIN_RATE_SQL.format("trade_log_return")} AS win_rate,
        {COMPOUND_RETURN_SQL.format("trade_log_return")} AS gross_return,
        {SHARPE_SQL.format("trade_log_return")} AS daily_sharpe
    FROM ({SIGNAL_SERIES_SQL}) GROUP BY symbol
)
SELECT symbol, edge_holds, n_trades, win_rate, gross_return, daily_sharpe,
    daily_sharpe * sqrt(252) AS annual_sharpe, bool_or(edge_holds) OVER () AS any_pass
FROM scores JOIN ({EDGE_GATE_SQL}) USING (symbol)
"""

CUMULATIVE_RETURNS_SQL = f"""
SELECT symbol, et_date, sum(trade_log_return) OVER w AS cum_log_return,
    row_number() OVER w - 1 = floor(0.75 * count(*) OVER (PARTITION BY symbol)) AS is_split
FROM ({SIGNAL_SERIES_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY et_date)
"""

PRICE_CURVES_SQL = f"""
WITH prices AS (
    SELECT symbol, et_date, unnest(['open', 'close']) AS price_column,
        unnest([if(isfinite(open) AND open > 0, open, NULL), close]) AS price
    FROM ({LOOKBACK_BARS_SQL})
), trades AS (
    SELECT *, ln(price / lag(price) OVER w) AS move,
        if(lag(price) OVER w > lag(price, 2) OVER w, -1, 1) AS signal
    FROM prices WINDOW w AS (PARTITION BY symbol, price_column ORDER BY et_date)
)
SELECT symbol, price_column, et_date, signal,
    if(move IS NULL, NULL, sum(signal * move) OVER w) AS long_short_curve,
    if(move IS NULL, NULL, sum(greatest(signal, 0) * move) OVER w) AS long_only_curve, is_split
FROM trades JOIN ({CUMULATIVE_RETURNS_SQL}) USING (symbol, et_date)
WINDOW w AS (PARTITION BY symbol, price_column ORDER BY et_date)
"""
