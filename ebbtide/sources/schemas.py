"""Schemas of the input tables. Each table is ``<name>.parquet`` in a job's data directory."""

# Raw daily bars, including every refetch; seq is the arrival order.
RAW_BARS_SCHEMA = """
    seq bigint, symbol string, ts timestamp,
    open double, high double, low double, close double, volume double
"""

# The broker's current trading flags, one row per symbol.
ASSETS_SCHEMA = (
    "symbol string, tradable boolean, shortable boolean, easy_to_borrow boolean"
)

# The trading calendar. With at most one row per date it is always small enough to broadcast.
MARKET_SESSIONS_SCHEMA = "et_date date, open_ts timestamp, close_ts timestamp"

# Current balances, one row per account; a null long_only means false.
ACCOUNTS_SCHEMA = """
    account_id bigint, equity double, cash double, buying_power double, portfolio_value double,
    long_only boolean
"""

# Each account's symbol universe and optional symbol weights; seq is the insertion order.
UNIVERSE_SCHEMA = "account_id bigint, symbol string"
WEIGHTS_SCHEMA = "seq bigint, account_id bigint, symbol string, weight double"

# Current positions, one row per account and symbol. The broker sends numbers as strings.
BROKER_POSITIONS_SCHEMA = """
    account_id bigint, symbol string, side string, qty string, qty_available string,
    avg_entry_price string, market_value string, unrealized_pl string, unrealized_plpc string
"""

# One row per order per fetch, with the order's state at fetch time.
BROKER_ORDERS_SCHEMA = """
    id string, account_id bigint,
    fetched_at timestamp, created_at timestamp, submitted_at timestamp, filled_at timestamp,
    symbol string, side string, qty string, filled_qty string,
    time_in_force string, order_type string, status string,
    limit_price string, filled_avg_price string, client_order_id string
"""

SNAPSHOT_POSITION_SCHEMA = """struct<
    symbol: string, side: string, qty: bigint, avg_entry_price: double, market_value: double,
    unrealized_pl: double, unrealized_plpc: double
>"""

SNAPSHOT_ORDER_SCHEMA = """struct<
    created_at: string, symbol: string, side: string, qty: bigint, filled_qty: bigint,
    time_in_force: string, status: string, client_order_id: string
>"""

# The account snapshot log; seq is the write order, which may differ from event-time order.
SNAPSHOTS_SCHEMA = f"""
    seq bigint, account_id bigint, taken_at timestamp, et_date date, label string,
    account struct<equity: double, cash: double, buying_power: double, portfolio_value: double>,
    positions array<{SNAPSHOT_POSITION_SCHEMA}>, open_orders array<{SNAPSHOT_ORDER_SCHEMA}>
"""

# Requests to launch the daily run, delivered at least once; a null dry_run means false.
RUN_REQUESTS_SCHEMA = (
    "request_id bigint, account_id bigint, requested_at timestamp, dry_run boolean"
)

# The log of previous runs, including dry runs and failed runs.
RUN_RECORDS_SCHEMA = """
    seq bigint, account_id bigint, et_run_date date, et_run_time timestamp,
    account_equity double, dry_run boolean, any_failure boolean
"""

# Whole text files, one per row; kind is ohlc_csv, snapshot_log or orders_csv.
LANDING_FILES_SCHEMA = (
    "file_id bigint, kind string, account_id bigint, file_date date, content string"
)
