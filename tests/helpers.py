"""Helpers for building small input tables and comparing job output with DuckDB query results."""

import itertools
import math
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.settings import AS_OF, MARKET_ZONE, RUN_TIME
from ebbtide.sources import schemas

TABLE_SCHEMAS = {
    "raw_bars": schemas.RAW_BARS_SCHEMA,
    "assets": schemas.ASSETS_SCHEMA,
    "market_sessions": schemas.MARKET_SESSIONS_SCHEMA,
    "accounts": schemas.ACCOUNTS_SCHEMA,
    "universe": schemas.UNIVERSE_SCHEMA,
    "weights": schemas.WEIGHTS_SCHEMA,
    "broker_positions": schemas.BROKER_POSITIONS_SCHEMA,
    "broker_orders": schemas.BROKER_ORDERS_SCHEMA,
    "snapshots": schemas.SNAPSHOTS_SCHEMA,
    "run_requests": schemas.RUN_REQUESTS_SCHEMA,
    "run_records": schemas.RUN_RECORDS_SCHEMA,
    "landing_files": schemas.LANDING_FILES_SCHEMA,
}

# Supplies increasing seq and id values, so rows built later are treated as more recent.
id_counter = itertools.count(1)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of an input table to a single Parquet file. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def new_york_time(day: date, local_time: str = "00:00") -> datetime:
    """Convert a New York date and local time to a UTC datetime."""
    return datetime.combine(
        day, time.fromisoformat(local_time), MARKET_ZONE
    ).astimezone(timezone.utc)


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days=days)


def make_bar(symbol: str, day: date, close: float | None, **values) -> dict:
    return {
        "seq": next(id_counter),
        "symbol": symbol,
        "ts": new_york_time(day),
        "close": close,
        **values,
    }


def make_daily_bars(
    symbol: str, closes: list[float], last_day: date = days_ago(1)
) -> list[dict]:
    """Build one bar per calendar day, ending on ``last_day``."""
    first_day = last_day - timedelta(days=len(closes) - 1)
    return [
        make_bar(symbol, first_day + timedelta(days=i), close)
        for i, close in enumerate(closes)
    ]


def closes_from_log_returns(log_returns) -> list[float]:
    """Compute closing prices from log returns, starting at 100."""
    return [
        100 * math.exp(total) for total in itertools.accumulate(log_returns, initial=0)
    ]


def session(day: date, close: str = "16:00") -> dict:
    return {
        "et_date": day,
        "open_ts": new_york_time(day, "09:30"),
        "close_ts": new_york_time(day, close),
    }


def make_asset(symbol: str, **flags) -> dict:
    return {
        "symbol": symbol,
        "tradable": True,
        "shortable": True,
        "easy_to_borrow": True,
        **flags,
    }


def make_account(account_id: int, equity: float | None = 50_000.0, **values) -> dict:
    return {"account_id": account_id, "equity": equity, **values}


def make_universe_rows(account_id: int, *symbols: str) -> list[dict]:
    return [{"account_id": account_id, "symbol": symbol} for symbol in symbols]


def weight(account_id: int, symbol: str, target_weight: float | None) -> dict:
    return {
        "seq": next(id_counter),
        "account_id": account_id,
        "symbol": symbol,
        "weight": target_weight,
    }


def make_position(account_id: int, symbol: str, shares: int, **values) -> dict:
    return {
        "account_id": account_id,
        "symbol": symbol,
        "side": "short" if shares < 0 else "long",
        "qty": str(shares),
        "avg_entry_price": "100",
        **values,
    }


def make_order(account_id: int, symbol: str, **values) -> dict:
    return {
        "id": f"order-{next(id_counter):06d}",
        "account_id": account_id,
        "fetched_at": RUN_TIME,
        "created_at": new_york_time(days_ago(1), "15:00"),
        "symbol": symbol,
        "side": "buy",
        "qty": "10",
        "time_in_force": "cls",
        "status": "filled",
        **values,
    }


def make_snapshot(
    account_id: int, day: date, equity: float | None, label="post", **values
) -> dict:
    return {
        "seq": next(id_counter),
        "account_id": account_id,
        "taken_at": new_york_time(day, "14:00"),
        "et_date": day,
        "label": label,
        "account": {"equity": equity},
        "positions": [],
        "open_orders": [],
        **values,
    }


def make_run_request(
    account_id: int, requested_at: datetime, dry_run: bool | None = False
) -> dict:
    return {
        "request_id": next(id_counter),
        "account_id": account_id,
        "requested_at": requested_at,
        "dry_run": dry_run,
    }


def make_run_record(account_id: int, day: date, **values) -> dict:
    return {
        "seq": next(id_counter),
        "account_id": account_id,
        "et_run_date": day,
        "et_run_time": new_york_time(day, "14:00"),
        "account_equity": 50_000.0,
        "dry_run": False,
        "any_failure": False,
        **values,
    }


def make_landing_file(
    kind: str, content: str | None, account_id=None, file_date=AS_OF
) -> dict:
    return {
        "file_id": next(id_counter),
        "kind": kind,
        "account_id": account_id,
        "file_date": file_date,
        "content": content,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(list(actual.items()), list(expected.items()), tolerance)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame, expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, allowing floating-point rounding differences."""
    exact_columns = [name for name, dtype in actual.dtypes if "double" not in dtype]

    def sort_key(row: dict) -> list[str]:
        return [str(row[name]) for name in exact_columns]

    table = actual.toArrow()
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    actual_rows = sorted(table.cast(pa.schema(utc_fields)).to_pylist(), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, sorted(expected, key=sort_key)):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected)


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str | Path, tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` has the same columns, numeric types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    numeric_types = {pa.int32(): "int", pa.int64(): "bigint", pa.float64(): "double"}
    for field, (name, dtype) in zip(expected.schema, actual.dtypes):
        if field.type in numeric_types or dtype in numeric_types.values():
            assert dtype == numeric_types.get(field.type), name
    assert_same_rows(actual, expected.to_pylist(), tolerance)
