"""DuckDB reference queries used to test the default output of the ``trading_day`` jobs."""

from ebbtide.operators.launches_sql import SUCCESSES_SQL
from ebbtide.operators.portfolio_sql import WEIGHT_VIOLATIONS_SQL
from ebbtide.operators.rebalance_sql import (
    INTENDED_ORDERS_SQL,
    REBALANCE_PLAN_SQL,
    STALE_ORDERS_SQL,
)
from ebbtide.sources.broker_sql import ORDER_HISTORY_SQL

REBALANCE_RUN_SQL = f"""
WITH launch AS (
    SELECT TIMESTAMPTZ '2026-03-31 19:00:00+00' AS launched_at,
        CASE WHEN launched_at < close_ts - INTERVAL 150 MINUTE THEN 'too_early'
             WHEN launched_at > close_ts - INTERVAL 11 MINUTE THEN 'missed'
             ELSE 'in_window' END AS status
    FROM market_sessions
    WHERE et_date = DATE '2026-03-31' AND open_ts <= launched_at AND launched_at < close_ts
), screened AS (
    SELECT account_id,
        CASE WHEN account_id IN (SELECT account_id FROM ({WEIGHT_VIOLATIONS_SQL}))
                THEN 'bad_settings'
             WHEN account_id IN (
                SELECT account_id FROM ({SUCCESSES_SQL}) WHERE et_date = DATE '2026-03-31'
             ) THEN 'already_ran'
             ELSE coalesce((SELECT status FROM launch), 'market_closed') END AS status
    FROM accounts
), facts AS (
    SELECT account_id, if(transition = 'error', 'error', 'planned') AS fact
    FROM ({REBALANCE_PLAN_SQL})
    UNION ALL SELECT account_id, 'stale' FROM ({STALE_ORDERS_SQL})
    UNION ALL SELECT account_id, outcome FROM ({INTENDED_ORDERS_SQL})
)
SELECT screened.account_id,
    CASE WHEN status <> 'in_window' THEN status
         WHEN bool_or(fact = 'error') THEN 'failed' ELSE 'completed' END AS outcome,
    count(*) FILTER (fact IN ('error', 'planned')) AS n_symbols,
    count(*) FILTER (fact = 'error') AS n_errors, count(*) FILTER (fact = 'stale') AS n_stale,
    count(*) FILTER (fact = 'submit') AS n_submit,
    count(*) FILTER (fact = 'insufficient_qty') AS n_blocked,
    count(*) FILTER (fact = 'duplicate') AS n_duplicate
FROM screened LEFT JOIN facts ON facts.account_id = screened.account_id AND status = 'in_window'
GROUP BY screened.account_id, status
"""

SUBMISSION_AUDIT_SQL = f"""
WITH sent AS (
    SELECT *, count(*) OVER w AS n, count(*) FILTER (status = 'rejected') OVER w AS refused
    FROM ({ORDER_HISTORY_SQL}) WHERE starts_with(client_order_id, 'rebal-')
    WINDOW w AS (PARTITION BY account_id, client_order_id)
    QUALIFY row_number() OVER (w ORDER BY status = 'rejected', created_at, id) = 1
)
SELECT account_id, client_order_id, outcome AS plan_outcome, planned.qty AS planned_qty,
    coalesce(n, 0) AS n_orders, coalesce(refused, 0) AS n_rejected, id, status, sent.qty,
    filled_qty,
    CASE WHEN id IS NULL THEN if(outcome = 'insufficient_qty', 'held_back', 'not_sent')
         WHEN status IN ('rejected', 'filled') THEN status
         WHEN status NOT IN ('canceled', 'expired', 'replaced') THEN 'open'
         WHEN filled_qty > 0 THEN 'partial' ELSE 'unfilled' END AS verdict,
    CASE WHEN id IS NOT NULL AND outcome IS NOT NULL THEN (
        sent.symbol = planned.symbol AND sent.side = planned.side AND sent.qty = planned.qty
    ) IS TRUE END AS as_planned
FROM ({INTENDED_ORDERS_SQL}) AS planned FULL JOIN sent USING (account_id, client_order_id)
"""
