"""DuckDB reference SQL for the default output of the ``logs`` jobs; the tests compare the two."""

from ebbtide.sources.broker_sql import OPEN_ORDERS_SQL, POSITIONS_SQL

LOGGED_SNAPSHOTS_SQL = """
SELECT seq, account_id, taken_at, et_date, label,
    CASE WHEN isfinite(account.equity) THEN account.equity END AS equity,
    len(positions)::INT AS n_positions, len(open_orders)::INT AS n_open_orders
FROM snapshots
"""

CAPTURED_SNAPSHOTS_SQL = f"""
WITH held AS (
    SELECT account_id, list(struct_pack(
        symbol, side, qty, avg_entry_price, market_value, unrealized_pl, unrealized_plpc
    ) ORDER BY symbol) AS positions
    FROM ({POSITIONS_SQL}) GROUP BY account_id
), waiting AS (
    SELECT account_id, list(struct_pack(
        created_at := strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S'),
        symbol := symbol, side := side, qty := qty, filled_qty := filled_qty,
        time_in_force := time_in_force, status := status, client_order_id := client_order_id
    ) ORDER BY place) AS open_orders
    FROM ({OPEN_ORDERS_SQL}) GROUP BY account_id
)
SELECT account_id, TIMESTAMPTZ '2026-03-31 19:00:00+00' AS taken_at, DATE '2026-03-31' AS et_date,
    'post' AS label,
    struct_pack(
        equity, cash, buying_power, portfolio_value := coalesce(portfolio_value, equity)
    ) AS account,
    coalesce(positions, []) AS positions, coalesce(open_orders, []) AS open_orders
FROM accounts LEFT JOIN held USING (account_id) LEFT JOIN waiting USING (account_id)
"""

RUN_MARKERS_SQL = """
SELECT account_id, et_run_date, seq, et_run_time, account_equity
FROM run_records WHERE NOT dry_run AND NOT any_failure
QUALIFY row_number() OVER (PARTITION BY account_id, et_run_date ORDER BY et_run_time, seq) = 1
"""
