"""DuckDB reference queries used to test the jobs in ``fills`` with their default arguments."""

from ebbtide.operators.rebalance_sql import CLOSED_BARS_SQL
from ebbtide.sources.bars_sql import CLEAN_BARS_SQL
from ebbtide.sources.broker_sql import ORDER_HISTORY_SQL, POSITIONS_SQL

FILLS_SQL = f"""
SELECT id, account_id, symbol, coalesce(filled_at, created_at) AS fill_time,
    if(side = 'buy', filled_qty, -filled_qty) AS signed_qty, filled_avg_price AS price
FROM ({ORDER_HISTORY_SQL}) WHERE filled_qty > 0 AND side IN ('buy', 'sell')
"""

POSITION_LEDGER_SQL = f"""
SELECT * EXCLUDE (price),
    (sum(signed_qty) OVER (PARTITION BY account_id, symbol ORDER BY fill_time, id))::BIGINT
        AS position_qty
FROM ({FILLS_SQL})
"""

POSITION_RECONCILIATION_SQL = f"""
WITH ledger AS (SELECT account_id, symbol, sum(signed_qty) AS total FROM ({FILLS_SQL}) GROUP BY ALL)
SELECT account_id, symbol, coalesce(total, 0)::BIGINT AS ledger_qty,
    coalesce(signed_qty, 0) AS broker_qty, broker_qty - ledger_qty AS difference,
    CASE WHEN difference = 0 THEN 'match' WHEN total IS NULL THEN 'no_fills'
         WHEN signed_qty IS NULL THEN 'not_at_broker' ELSE 'mismatch' END AS verdict
FROM ledger FULL JOIN ({POSITIONS_SQL}) USING (account_id, symbol)
"""

MARK_TO_MARKET_SQL = f"""
WITH priced AS (
    SELECT *, timezone('America/New_York', fill_time)::DATE AS fill_date
    FROM ({FILLS_SQL}) WHERE price > 0
), days AS (
    SELECT account_id, symbol, et_date, sum(signed_qty)::BIGINT AS position_qty,
        sum(signed_qty * price) AS cost
    FROM priced JOIN market_sessions ON et_date >= fill_date WHERE et_date < DATE '2026-03-31'
    GROUP BY account_id, symbol, et_date HAVING position_qty <> 0 OR max(fill_date) = et_date
)
SELECT account_id, symbol, et_date, position_qty, close AS mark,
    if(position_qty = 0, -cost, position_qty * close - cost) AS total_pnl
FROM days ASOF LEFT JOIN ({CLEAN_BARS_SQL}) USING (symbol, et_date)
"""

WRONG_SIDE_SPELLS_SQL = f"""
WITH calendar AS (
    SELECT et_date, row_number() OVER w AS number, lead(et_date) OVER w AS next_date
    FROM market_sessions WHERE et_date < DATE '2026-03-31' WINDOW w AS (ORDER BY et_date)
), held AS MATERIALIZED (
    SELECT *, et_date AS as_of FROM ({MARK_TO_MARKET_SQL}) JOIN calendar USING (et_date)
    SEMI JOIN universe USING (account_id, symbol)
), wrong AS MATERIALIZED (
    SELECT *, number - row_number() OVER (PARTITION BY account_id, symbol ORDER BY number) AS spell,
        coalesce(next_date, et_date) AS valued_on
    FROM held JOIN ({CLOSED_BARS_SQL.format(days="SELECT * FROM held")}) USING (symbol, as_of)
    WHERE sign(position_qty) * signal < 0
), tries AS (
    SELECT DISTINCT account_id, symbol, timezone('America/New_York', created_at)::DATE AS tried_on
    FROM ({ORDER_HISTORY_SQL}) WHERE starts_with(client_order_id, 'rebal-')
), valued AS (
    SELECT wrong.*, later.close AS next_mark FROM wrong ASOF JOIN ({CLEAN_BARS_SQL}) AS later
        ON later.symbol = wrong.symbol AND later.et_date <= valued_on
)
SELECT valued.account_id, valued.symbol, min(et_date) AS first_date, max(et_date) AS last_date,
    count(*) AS n_sessions, max(abs(position_qty)) AS max_qty, count(tried_on) AS n_tried,
    sum(position_qty * (next_mark - mark)) AS pnl, bool_or(next_date IS NULL) AS ongoing
FROM valued LEFT JOIN tries
    ON tries.account_id = valued.account_id AND tries.symbol = valued.symbol AND tried_on = et_date
GROUP BY valued.account_id, valued.symbol, spell
"""

EXECUTION_QUALITY_SQL = f"""
WITH auction AS (
    SELECT *, timezone('America/New_York', created_at)::DATE AS et_date FROM ({ORDER_HISTORY_SQL})
    WHERE time_in_force = 'cls' AND status IN ('filled', 'expired')
        AND side IN ('buy', 'sell') AND qty > 0
), measured AS (
    SELECT *, CASE WHEN filled_qty > 0 AND filled_avg_price > 0
        THEN (filled_avg_price / close - 1) * if(side = 'buy', 10000, -10000) END AS slippage
    FROM auction LEFT JOIN ({CLEAN_BARS_SQL}) USING (symbol, et_date)
)
SELECT symbol, date_trunc('month', et_date)::DATE AS month_start, count(*) AS n_orders,
    count(*) FILTER (filled_qty > 0 AND filled_qty < qty) AS n_partial,
    sum(filled_qty) / sum(qty) AS fill_rate, count(slippage) AS n_priced,
    sum(slippage * filled_qty * close) / sum(filled_qty * close) FILTER (slippage IS NOT NULL)
        AS slippage_bps
FROM measured GROUP BY 1, 2
"""

CASH_RECONCILIATION_SQL = f"""
WITH periods AS (
    SELECT seq, account_id, taken_at, lag(taken_at) OVER w AS since,
        account.cash - lag(account.cash) OVER w AS cash_change
    FROM snapshots WHERE isfinite(account.cash)
    WINDOW w AS (PARTITION BY account_id ORDER BY taken_at, seq) QUALIFY since IS NOT NULL
), explained AS (
    SELECT seq, periods.account_id, taken_at, cash_change, count(id) AS n_fills,
        count(id) FILTER ((price > 0) IS NOT TRUE) AS n_unpriced,
        coalesce(sum(-signed_qty * price) FILTER (price > 0), 0) AS trade_cash
    FROM periods LEFT JOIN ({FILLS_SQL}) AS fills
        ON fills.account_id = periods.account_id AND fill_time > since AND fill_time <= taken_at
    GROUP BY 1, 2, 3, 4
)
SELECT *, cash_change - trade_cash AS unexplained,
    sum(cash_change - trade_cash) OVER (PARTITION BY account_id ORDER BY taken_at, seq)
        AS unexplained_so_far,
    CASE WHEN n_unpriced > 0 THEN 'unpriced'
         WHEN round(abs(unexplained), 6) <= 0.01 THEN 'match' ELSE 'mismatch' END AS verdict
FROM explained
"""
