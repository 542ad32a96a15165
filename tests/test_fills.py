import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from ebbtide.operators import fills
from ebbtide.operators.fills_sql import FILLS_SQL
from ebbtide.settings import MARKET_ZONE
from tests.helpers import (
    assert_same_rows,
    days_ago,
    new_york_time,
    make_order,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

PRICED_FILLS_SQL = f"SELECT * FROM ({FILLS_SQL}) WHERE price > 0 ORDER BY fill_time, id"


def make_fill(
    signed_qty: int, price: float, offset_seconds: int, account_id: int = 1, **overrides
) -> dict:
    return make_order(
        account_id,
        "A",
        side="buy" if signed_qty > 0 else "sell",
        filled_qty=str(abs(signed_qty)),
        filled_avg_price=f"{price:.2f}",
        filled_at=new_york_time(days_ago(40)) + timedelta(seconds=offset_seconds),
        **overrides,
    )


def reference_average_costs(data_dir: str) -> list[dict]:
    positions = defaultdict(lambda: (0, 0.0))
    ledger = []
    for row in run_sql(PRICED_FILLS_SQL, data_dir).to_pylist():
        key = (row["account_id"], row["symbol"])
        fill_qty = row["signed_qty"]
        price = row["price"]
        (held_qty, avg_cost), realized_pnl = positions[key], 0.0
        if held_qty * fill_qty >= 0:
            avg_cost = (abs(held_qty) * avg_cost + abs(fill_qty) * price) / abs(
                held_qty + fill_qty
            )
        else:
            realized_pnl = math.copysign(
                min(abs(held_qty), abs(fill_qty)), held_qty
            ) * (price - avg_cost)
            avg_cost = price if abs(fill_qty) > abs(held_qty) else avg_cost
        positions[key] = held_qty + fill_qty, avg_cost
        ledger.append(
            {name: row[name] for name in ("id", "account_id", "symbol")}
            | {
                "position_qty": held_qty + fill_qty,
                "avg_entry_price": avg_cost if held_qty + fill_qty else None,
                "realized_pnl": realized_pnl,
            }
        )
    return ledger


def test_ledger_counts_partial_fills_of_expired_orders_once(spark, tmp_path):
    partial_fill = make_fill(25, 10, 0, status="expired")
    records = [
        partial_fill,
        partial_fill,
        make_fill(18, 10, 30),
        make_fill(0, 10, 61),
        make_fill(-50, 10, 9_000),
    ]
    ledger_df = fills.position_ledger(
        spark, write_tables(tmp_path, broker_orders=records)
    )
    assert [
        qty for _, qty in collect_sorted_rows(ledger_df, "fill_time", "position_qty")
    ] == [25, 43, -7]


def test_average_cost_when_increasing_closing_and_reversing_position(spark, tmp_path):
    trades = [(10, 100), (10, 110), (-5, 120), (-25, 100), (10, 90)]
    records = [make_fill(qty, price, 40 * n) for n, (qty, price) in enumerate(trades)]

    ledger_df = fills.average_cost_ledger(
        spark, write_tables(tmp_path, broker_orders=records)
    )

    assert [row[3:] for row in collect_sorted_rows(ledger_df)] == [
        (10, 100.0, 0.0),
        (20, 105.0, 0.0),
        (15, 105.0, 75.0),
        (-10, 100.0, -75.0),
        (0, None, 100.0),
    ]


def test_round_trips_match_share_by_share_reference(spark, data_dir):
    trips_by_key = defaultdict(list)
    held_qty = defaultdict(int)
    for row in run_sql(PRICED_FILLS_SQL, data_dir).to_pylist():
        key = (row["account_id"], row["symbol"])
        sign = 1 if row["signed_qty"] > 0 else -1
        for _ in range(abs(row["signed_qty"])):
            if held_qty[key] == 0:
                trips_by_key[key].append([])
            held_qty[key] += sign
            trips_by_key[key][-1].append(
                (row["id"], row["fill_time"], held_qty[key], -sign * row["price"])
            )

    expected = []
    for (account_id, symbol), trips in trips_by_key.items():
        for trip_no, trip in enumerate(trips, 1):
            fill_ids, fill_times, positions, cash_flows = zip(*trip)
            expected.append(
                {
                    "account_id": account_id,
                    "symbol": symbol,
                    "trip_no": trip_no,
                    "side": "long" if positions[0] > 0 else "short",
                    "opened_at": fill_times[0],
                    "closed_at": None if positions[-1] else fill_times[-1],
                    "n_fills": len(set(fill_ids)),
                    "peak_qty": max(map(abs, positions)),
                    "pnl": None if positions[-1] else math.fsum(cash_flows),
                }
            )

    assert_same_rows(fills.round_trips(spark, data_dir), expected, tolerance=1e-7)


def test_average_costs_match_fill_by_fill_reference(spark, data_dir):
    ledger_df = fills.average_cost_ledger(spark, data_dir)
    assert_same_rows(ledger_df, reference_average_costs(data_dir), tolerance=1e-7)


def test_average_costs_stay_accurate_over_long_history_without_flat_position(
    spark, tmp_path
):
    rng = random.Random(2)
    # The first minute alone has more rows than fit in one Arrow batch.
    records = [make_fill(5, 100, 0)] + [
        make_fill(900 * (-1) ** n, rng.uniform(50, 150), max(0, n - 11_000) * 7)
        for n in range(14_000)
    ]
    data_dir = write_tables(tmp_path, broker_orders=records)

    ledger_df = fills.average_cost_ledger(spark, data_dir)

    assert_same_rows(ledger_df, reference_average_costs(data_dir), tolerance=1e-7)


@pytest.fixture
def crowded_dir(tmp_path) -> str:
    days = [0, 20]
    records = [
        make_fill(1, 10, day * 86_400, n * 7)
        for n in range(20_000)
        for day in days[n % 2 :]
    ]
    return write_tables(tmp_path, broker_orders=records)


@pytest.mark.parametrize("tables", ["awkward_dir", "crowded_dir"])
def test_approx_distinct_trader_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    traders = defaultdict(list)
    for row in run_sql(FILLS_SQL, data_dir).to_pylist():
        for period in ("all", f"{row['fill_time'].astimezone(MARKET_ZONE):%Y-%m}"):
            traders[row["symbol"], period].append(row["account_id"])

    estimates = collect_sorted_rows(fills.distinct_traders_approx(spark, data_dir))

    assert estimates == [
        (*key, len(account_ids), pytest.approx(len(set(account_ids)), rel=0.03))
        for key, account_ids in sorted(traders.items())
    ]
