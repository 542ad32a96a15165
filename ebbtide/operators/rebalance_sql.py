"""DuckDB reference queries for parity tests of the ``rebalance`` jobs with default arguments."""

from ebbtide.functions.columns_sql import ROUNDED_ABS_SQL
from ebbtide.operators.portfolio_sql import RESOLVED_WEIGHTS_SQL
from ebbtide.sources.bars_sql import CLEAN_BARS_SQL
from ebbtide.sources.broker_sql import IS_OPEN_SQL, ORDER_HISTORY_SQL, POSITIONS_SQL

# In the next three templates, {days} is a subquery of symbols or accounts and their as_of dates.
CLOSED_BARS_SQL = f"""
WITH latest AS (
    SELECT wanted.symbol, as_of, list(et_date ORDER BY et_date DESC) AS dates,
        list(close ORDER BY et_date DESC) AS closes
    FROM (SELECT DISTINCT symbol, as_of FROM ({{days}})) AS wanted
    JOIN ({CLEAN_BARS_SQL}) AS bars
        ON bars.symbol = wanted.symbol AND et_date BETWEEN as_of - 14 AND as_of - 1
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT symbol, as_of, dates[2] AS prev_prev_date, dates[1] AS prev_date,
    closes[2] AS prev_prev_close, closes[1] AS prev_close,
    ln(closes[1] / closes[2]) AS lag_return, if(closes[1] > closes[2], -1, 1) AS signal
FROM latest
"""

DATED_TARGETS_SQL = f"""
WITH due AS (SELECT * FROM ({RESOLVED_WEIGHTS_SQL}) JOIN ({{days}}) USING (account_id)),
screened AS (
    SELECT *, CASE WHEN weight = 0 THEN 'no_allocation'
        WHEN symbol NOT IN (SELECT symbol FROM assets) THEN 'error'
        WHEN tradable IS NOT TRUE THEN 'not_tradable'
        WHEN signal IS NULL OR isfinite(equity) IS NOT TRUE THEN 'error' ELSE 'ok' END AS status
    FROM due JOIN accounts USING (account_id) LEFT JOIN assets USING (symbol)
    LEFT JOIN ({CLOSED_BARS_SQL.format(days="SELECT * FROM due")}) USING (symbol, as_of)
)
SELECT account_id, as_of, symbol, weight, status, prev_close, signal,
    greatest(trunc(equity * 0.95::DOUBLE * weight / prev_close), 0)::BIGINT AS target_abs_qty,
    shortable IS TRUE AND easy_to_borrow IS TRUE AND long_only IS NOT TRUE AS can_short
FROM screened WHERE status = 'ok'
UNION ALL BY NAME
SELECT account_id, as_of, symbol, weight, status FROM screened WHERE status <> 'ok'
"""

DATED_PLANS_SQL = f"""
WITH sized AS (
    SELECT *, signal * target_abs_qty AS t,
        CASE WHEN status = 'ok' THEN coalesce(signed_qty, 0) END AS c
    FROM ({DATED_TARGETS_SQL}) LEFT JOIN ({POSITIONS_SQL}) USING (account_id, symbol)
)
SELECT account_id, as_of, symbol, weight, signal,
    CASE WHEN status <> 'ok' THEN status WHEN signal = -1 AND NOT can_short THEN 'shortable_skip'
         WHEN t = c THEN 'no_op' WHEN c = 0 THEN 'open'
         WHEN t = 0 OR sign(t) = sign(c) THEN 'scale' ELSE 'flip' END AS transition,
    c AS current_qty, if(transition IN ('shortable_skip', 'flip'), 0, t) AS target_qty,
    target_qty - c AS delta
FROM sized
"""

TODAY_SQL = "SELECT account_id, DATE '2026-03-31' AS as_of FROM accounts"
TARGET_SIZES_SQL = (
    f"SELECT * EXCLUDE (as_of) FROM ({DATED_TARGETS_SQL.format(days=TODAY_SQL)})"
)
REBALANCE_PLAN_SQL = (
    f"SELECT * EXCLUDE (as_of) FROM ({DATED_PLANS_SQL.format(days=TODAY_SQL)})"
)

INTENDED_ORDERS_SQL = f"""
WITH planned AS (
    SELECT account_id, symbol, current_qty, if(delta > 0, 'buy', 'sell') AS side, abs(delta) AS qty,
        if(transition IN ('open', 'scale'), transition, transition || '_close') AS action,
        side || if(abs(target_qty) > abs(current_qty), '_to_open', '_to_close') AS intent,
        'rebal-2026-03-31-' || symbol || '-' || action AS client_order_id
    FROM ({REBALANCE_PLAN_SQL})
    WHERE transition IN ('open', 'scale', 'flip')
        OR (transition = 'shortable_skip' AND current_qty > 0)
)
SELECT planned.* EXCLUDE (current_qty),
    CASE WHEN if(planned.side = 'sell', current_qty > 0, current_qty < 0)
            AND planned.qty > available_qty THEN 'insufficient_qty'
         WHEN EXISTS (
            FROM broker_orders AS sent WHERE sent.account_id = planned.account_id
                AND sent.client_order_id = planned.client_order_id
         ) THEN 'duplicate' ELSE 'submit' END AS outcome
FROM planned LEFT JOIN ({POSITIONS_SQL}) USING (account_id, symbol)
"""

AUCTION_PARTICIPATION_SQL = f"""
WITH demand AS (
    SELECT symbol, count(*) AS n_orders, sum(if(side = 'buy', qty, 0))::BIGINT AS buy_qty,
        sum(if(side = 'sell', qty, 0))::BIGINT AS sell_qty, buy_qty - sell_qty AS net_qty
    FROM ({INTENDED_ORDERS_SQL}) WHERE outcome = 'submit' GROUP BY symbol
), supply AS (
    SELECT symbol, avg(volume) FILTER (isfinite(volume) AND volume > 0) AS avg_volume
    FROM ({CLEAN_BARS_SQL}) WHERE et_date BETWEEN DATE '2026-03-17' AND DATE '2026-03-30'
    GROUP BY symbol
)
SELECT *, 100 * abs(net_qty) / avg_volume AS volume_pct FROM demand LEFT JOIN supply USING (symbol)
"""

DECISION_TABLE_SQL = f"""
SELECT account_id, symbol,
    printf('%.2f%%', {ROUNDED_ABS_SQL.format("round(weight * 100, 6)", 2)}) AS weight_text,
    CASE signal WHEN 1 THEN 'LONG' WHEN -1 THEN 'SHORT' ELSE '—' END AS signal_text, transition,
    coalesce(current_qty || ' → ' || target_qty, '—') AS position_text,
    coalesce(side || ' ' || qty, '—') AS orders_text
FROM ({REBALANCE_PLAN_SQL}) LEFT JOIN ({INTENDED_ORDERS_SQL}) USING (account_id, symbol)
"""

STALE_ORDERS_SQL = f"""
SELECT id, account_id, symbol, created_at, status, client_order_id,
    count(*) OVER (PARTITION BY account_id, symbol) AS n_stale
FROM ({ORDER_HISTORY_SQL}) JOIN ({RESOLVED_WEIGHTS_SQL}) USING (account_id, symbol)
JOIN assets USING (symbol)
WHERE {IS_OPEN_SQL} AND weight > 0 AND tradable
    AND starts_with(client_order_id, 'rebal-2026-03-31') IS NOT TRUE
"""

REQUESTED_DAYS_SQL = """
SELECT DISTINCT symbol, timezone('America/New_York', requested_at)::DATE AS as_of
FROM run_requests JOIN universe USING (account_id)
"""

LAST_CLOSED_BARS_SQL = f"""
SELECT symbol, as_of, if(signal IS NULL, 'too_few_bars', 'ok') AS status,
    prev_prev_date, prev_date, prev_prev_close, prev_close, lag_return, signal
FROM ({REQUESTED_DAYS_SQL})
LEFT JOIN ({CLOSED_BARS_SQL.format(days=REQUESTED_DAYS_SQL)}) USING (symbol, as_of)
"""

ORDER_SIGNAL_AUDIT_SQL = f"""
WITH keyed AS (
    SELECT *, timezone('America/New_York', created_at)::DATE AS as_of FROM ({ORDER_HISTORY_SQL})
    WHERE side IN ('buy', 'sell') AND client_order_id IN (
        'rebal-' || as_of || '-' || symbol || '-open',
        'rebal-' || as_of || '-' || symbol || '-flip_close'
    )
)
SELECT id, account_id, symbol, as_of AS et_date, if(side = 'buy', 1, -1) AS order_signal,
    signal AS bar_signal,
    CASE WHEN signal IS NULL THEN 'no_signal' WHEN signal = order_signal THEN 'agrees'
         ELSE 'differs' END AS verdict
FROM keyed LEFT JOIN ({CLOSED_BARS_SQL.format(days="SELECT * FROM keyed")}) USING (symbol, as_of)
"""
