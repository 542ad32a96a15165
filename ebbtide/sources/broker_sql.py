"""DuckDB reference queries that the tests compare with the ``broker`` jobs' default output."""

from ebbtide.functions.columns_sql import PLAIN_DECIMAL_SQL

NORMALIZE_ENUM_SQL = "lower(split_part({0}, '.', -1))"
WHOLE_SHARES_SQL = r"""
try_cast(regexp_extract({0}, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT)
"""
IS_OPEN_SQL = "status NOT IN ('filled', 'canceled', 'expired', 'rejected', 'replaced')"

POSITIONS_SQL = f"""
WITH typed AS (
    SELECT account_id, symbol, {NORMALIZE_ENUM_SQL.format("side")} AS side,
        coalesce({WHOLE_SHARES_SQL.format("qty")}, 0) AS qty,
        {WHOLE_SHARES_SQL.format("qty_available")} AS available,
        {PLAIN_DECIMAL_SQL.format("avg_entry_price")} AS avg_entry_price,
        {PLAIN_DECIMAL_SQL.format("market_value")} AS market_value,
        {PLAIN_DECIMAL_SQL.format("unrealized_pl")} AS unrealized_pl,
        coalesce({PLAIN_DECIMAL_SQL.format("unrealized_plpc")}, 0) AS unrealized_plpc
    FROM broker_positions
)
SELECT account_id, symbol, side, qty, if(side = 'short', -abs(qty), abs(qty)) AS signed_qty,
    abs(coalesce(available, qty)) AS available_qty,
    avg_entry_price, market_value, unrealized_pl, unrealized_plpc
FROM typed
"""

ORDER_VERSIONS_SQL = f"""
SELECT DISTINCT id, account_id, date_trunc('second', created_at) AS created_at,
    date_trunc('second', submitted_at) AS submitted_at,
    date_trunc('second', filled_at) AS filled_at, symbol, {NORMALIZE_ENUM_SQL.format("side")} AS side,
    {WHOLE_SHARES_SQL.format("qty")} AS qty,
    coalesce({WHOLE_SHARES_SQL.format("filled_qty")}, 0) AS filled_qty,
    {NORMALIZE_ENUM_SQL.format("time_in_force")} AS time_in_force,
    {NORMALIZE_ENUM_SQL.format("order_type")} AS order_type, {NORMALIZE_ENUM_SQL.format("status")} AS status,
    {PLAIN_DECIMAL_SQL.format("limit_price")} AS limit_price,
    {PLAIN_DECIMAL_SQL.format("filled_avg_price")} AS filled_avg_price,
    nullif(client_order_id, '') AS client_order_id, fetched_at
FROM broker_orders
"""

ORDER_HISTORY_SQL = f"""
SELECT * EXCLUDE (fetched_at) FROM ({ORDER_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

OPEN_ORDERS_SQL = f"""
WITH newest AS (
    SELECT * FROM ({ORDER_HISTORY_SQL}) SEMI JOIN universe USING (account_id, symbol)
    WHERE {IS_OPEN_SQL}
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, id DESC) <= 50
)
SELECT account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY created_at, id))::INT AS place,
    id, created_at, symbol, side, qty, filled_qty, time_in_force, status, client_order_id
FROM newest
"""

RECENT_ORDERS_SQL = f"""
WITH newest AS (
    SELECT * FROM ({ORDER_HISTORY_SQL}) SEMI JOIN universe USING (account_id, symbol)
    WHERE created_at > TIMESTAMPTZ '2026-03-24 19:00:00+00'
        AND created_at <= TIMESTAMPTZ '2026-03-31 19:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, id DESC) <= 10
)
SELECT account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY created_at, id))::INT AS place,
    id, created_at, symbol, side, qty, filled_qty, status, filled_avg_price
FROM newest
"""

ORDER_EXPORT_SQL = f"""
WITH latest AS (
    SELECT * FROM broker_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
SELECT account_id, strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at,
    strftime(timezone('UTC', submitted_at), '%Y-%m-%d %H:%M:%S') AS submitted_at,
    strftime(timezone('UTC', filled_at), '%Y-%m-%d %H:%M:%S') AS filled_at,
    nullif(symbol, '') AS symbol, nullif({NORMALIZE_ENUM_SQL.format("side")}, '') AS side,
    nullif(qty, '') AS qty, nullif(filled_qty, '') AS filled_qty,
    nullif({NORMALIZE_ENUM_SQL.format("time_in_force")}, '') AS time_in_force,
    nullif({NORMALIZE_ENUM_SQL.format("order_type")}, '') AS type,
    nullif({NORMALIZE_ENUM_SQL.format("status")}, '') AS status, nullif(limit_price, '') AS limit_price,
    nullif(filled_avg_price, '') AS filled_avg_price,
    nullif(client_order_id, '') AS client_order_id, id
FROM latest SEMI JOIN universe USING (account_id, symbol)
"""
