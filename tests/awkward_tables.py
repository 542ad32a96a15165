"""Random edge-case input tables that satisfy the schema guarantees but no other assumptions.

All rows are synthetic test data, including the malformed text.
"""

import csv
import io
import json
import math
import random
from datetime import date, timedelta

from ebbtide.settings import AS_OF, MARKET_ZONE, RUN_TIME
from ebbtide.sources.broker import EXPORT_FIELDS
from tests.helpers import (
    make_account,
    make_asset,
    make_bar,
    closes_from_log_returns,
    make_daily_bars,
    days_ago,
    make_landing_file,
    make_run_request,
    make_universe_rows,
    new_york_time,
    make_order,
    make_position,
    make_run_record,
    session,
    make_snapshot,
    weight,
)

# The last two sort differently by code point than by UTF-16 code unit.
TRADED_SYMBOLS = ["HOT", "AA", "AB.B", "AC-W", "aa", " AA", "ＺＺ", "𝐙𝐙"]
SYMBOLS = [
    *TRADED_SYMBOLS,
    "FLAT",
    "STEADY",
    "ONE",
    "TWO",
    "VOID",
    "OLD",
    "YOUNG",
    "UNKNOWN",
]
ACCOUNT_IDS = range(1, 41)
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -5.0]
BAD_NUMERIC_STRINGS = ["", "n/a", " 5", "5\n", "1e2", "NaN", ".5", "5.", "٣", "9" * 400]
EDGE_CASE_KEYS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\r\nlines",
    "back\\",
    "注文",
    "REBAL-x",
]


def _generate_bars(rng: random.Random) -> list[dict]:
    rows = []
    market_returns = [rng.gauss(0, 0.01) for _ in range(430)]
    for symbol in TRADED_SYMBOLS:
        noise_stddev = rng.choice([0.002, 0.006, 0.007, 0.02])
        closes = closes_from_log_returns(
            [log_return + rng.gauss(0, noise_stddev) for log_return in market_returns]
        )
        for age, close in zip(range(427, -3, -1), closes):
            for _ in range(
                rng.choice([0, 1, 1, 1, 1, 1, 1, 2]) * (4 if symbol == "HOT" else 1)
            ):
                price = round(close * rng.choice([1, 1, 1.002]), 1)
                rows.append(
                    make_bar(
                        symbol,
                        days_ago(age),
                        rng.choice(BAD_NUMBERS) if rng.random() < 0.04 else price,
                        ts=new_york_time(
                            days_ago(age), rng.choice(["00:00", "23:59:59.999999"])
                        ),
                        open=rng.choice([price, *BAD_NUMBERS]),
                        high=rng.choice([price + 1, price - 1, None, math.nan]),
                        low=rng.choice([price - 1, price + 1, None, math.nan]),
                        volume=rng.choice([9_000.0, 12_500.0, rng.choice(BAD_NUMBERS)]),
                    )
                )
    rows += make_daily_bars("FLAT", [7.0] * 200)
    rows += make_daily_bars("STEADY", closes_from_log_returns([0.003] * 200))
    rows += make_daily_bars("ONE", [5.0]) + make_daily_bars("VOID", [None, 0.0])
    rows += [make_bar("TWO", days_ago(14), 5.0), make_bar("TWO", days_ago(13), 6.0)]
    rows += make_daily_bars(
        "OLD", closes_from_log_returns(market_returns[:150]), last_day=date(2021, 7, 1)
    )
    rows += make_daily_bars("YOUNG", closes_from_log_returns(market_returns[-80:-3]))
    rng.shuffle(rows)
    return rows


def _generate_settings_tables(rng: random.Random) -> dict[str, list[dict]]:
    tables = {"accounts": [], "universe": [], "weights": [], "broker_positions": []}
    for account_id in ACCOUNT_IDS:
        equity = rng.choice(
            [*BAD_NUMBERS, *[round(rng.uniform(4e4, 6e4), 2)] * 14, 50_000.0]
        )
        if account_id < max(ACCOUNT_IDS) - 1:
            long_only = rng.choice([None, False, True])
            tables["accounts"].append(
                make_account(account_id, equity, long_only=long_only)
            )

        universe_symbols = rng.choices(
            rng.choice([TRADED_SYMBOLS, SYMBOLS]), k=rng.choice([0, 1, 2, 3, 4, 8])
        )
        tables["universe"] += make_universe_rows(
            account_id, *(TRADED_SYMBOLS if account_id == 1 else universe_symbols)
        )
        if account_id > 1 and rng.random() < 0.5:
            for symbol in rng.choices([*universe_symbols * 5, "AA"], k=3):
                target_weight = rng.choice(
                    [0.0, 0.12345, 0.25, 1 / 3, 0.5] * 8 + BAD_NUMBERS
                )
                tables["weights"].append(weight(account_id, symbol, target_weight))

        for symbol in sorted(
            {*universe_symbols[:3], *rng.sample(SYMBOLS, rng.randrange(2))}
        ):
            amounts = [
                None,
                *BAD_NUMERIC_STRINGS[:4],
                "2.675",
                "-1075.245",
                "+1200.5",
                "-0.001",
                "41200.5",
            ]
            tables["broker_positions"].append(
                make_position(
                    account_id,
                    symbol,
                    0,
                    side=rng.choice(
                        ["long", "SHORT", "PositionSide.SHORT", "short ", "a.b.LONG"]
                    ),
                    qty=rng.choice(
                        [
                            "12",
                            "-12.5",
                            "+300.0",
                            "0.9",
                            "-900",
                            rng.choice(BAD_NUMERIC_STRINGS),
                        ]
                    ),
                    qty_available=rng.choice([None, "", "0", "-12", "300.9"]),
                    avg_entry_price=rng.choice(amounts[1:]),
                    market_value=rng.choice(amounts),
                    unrealized_pl=rng.choice(amounts),
                    unrealized_plpc=rng.choice(amounts),
                )
            )
    return tables


def _generate_run_time(rng: random.Random):
    boundary_times = [
        "00:00",
        "09:30",
        "10:30",
        "12:49",
        "13:00",
        "13:30",
        "15:00",
        "15:49",
        "16:00",
    ]
    day = days_ago(rng.choice([0, 0, 7, rng.randrange(-2, 40), rng.randrange(40)]))
    return new_york_time(day, rng.choice(boundary_times)) + timedelta(
        microseconds=rng.choice([-1, 0, 0, 1])
    )


def _generate_orders(rng: random.Random, launches: list[dict]) -> list[dict]:
    """Generate orders whose versions can conflict on any field, even account and creation time."""
    rows = []
    for order_index in range(900):
        for fetch_index in range(rng.choice([1, 1, 2, 3])):
            if fetch_index == 0 or rng.random() < 0.2:
                request = rng.choice(launches)
                symbol = rng.choice(["HOT"] * 6 + SYMBOLS)
            created_at = request["requested_at"] + timedelta(
                seconds=rng.choice([-1e-6, 0, 0.5, 59, 300, 300.000001])
            )
            action = rng.choice(["open", "scale", "flip_close", "shortable_skip_close"])
            key = f"rebal-{created_at.astimezone(MARKET_ZONE).date()}-{symbol}-{action}"
            quantities = [
                None,
                rng.choice(BAD_NUMERIC_STRINGS),
                "0",
                "0.75",
                "-3",
                *["5", "10", "15.9"] * 4,
            ]
            filled_at = created_at + timedelta(hours=rng.choice([-30, 1, 50]))
            row = make_order(
                request["account_id"],
                symbol,
                id=f"{'aZ𝐙Ｚ'[order_index % 4]}{order_index}",
                fetched_at=RUN_TIME
                - timedelta(days=rng.choice([0, 45]), microseconds=fetch_index),
                created_at=created_at,
                submitted_at=rng.choice([None, created_at]),
                filled_at=rng.choice([None, filled_at]),
                side=rng.choice(["buy", "SELL", "OrderSide.BUY", "sell", "sell_short"]),
                qty=rng.choice(quantities),
                filled_qty=rng.choice(quantities),
                time_in_force=rng.choice(["cls", "TimeInForce.CLS", "day"]),
                order_type=rng.choice([None, "", "OrderType.MARKET"]),
                status=rng.choice(
                    ["filled", "EXPIRED", "OrderStatus.NEW", "held", "canceled"]
                ),
                filled_avg_price=rng.choice(
                    [None, "0", *[f"{rng.uniform(90, 110):.4f}"] * 6]
                ),
                client_order_id=rng.choice([key, key, key, rng.choice(EDGE_CASE_KEYS)]),
            )
            rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_snapshots(rng: random.Random) -> list[dict]:
    def generate_position() -> dict | None:
        position = {
            "symbol": rng.choice([None, "HOT", "HOT", "AA", "aa"]),
            "side": rng.choice([None, "long", "short", "SHORT"]),
            "qty": rng.choice([None, 0, 5, -5, 7]),
            "market_value": rng.choice([*BAD_NUMBERS, 100.5, -2_000.25]),
        }
        return rng.choice([None, *[position] * 6])

    rows = []
    for _ in range(1_200):
        account_id = 1 if rng.random() < 0.33 else min(rng.choices(ACCOUNT_IDS, k=3))
        day = days_ago(
            rng.randrange(-1, rng.choice([28, 30, 100]) if account_id % 3 else 29)
        )
        equity = rng.choice(
            [50_000.0, 49_000.0, 51_000.0, round(rng.uniform(4.5e4, 5.5e4), 2)]
        )
        if account_id % 2 and rng.random() < 0.2:
            equity = rng.choice(BAD_NUMBERS)
        rows.append(
            make_snapshot(
                account_id,
                day,
                equity,
                label=rng.choice(["pre", "post", "POST", "market_open"]),
                taken_at=_generate_run_time(rng),
                account=rng.choice([None, *[{"equity": equity}] * 12]),
                positions=rng.choice(
                    [None, *[[generate_position() for _ in range(n)] for n in range(4)]]
                ),
                open_orders=rng.choice([None, [], [None, {"symbol": "AA"}]]),
            )
        )
    return rows


def _generate_price_file(rng: random.Random) -> str:
    lines = ["t,T,s,i,o,h,l,c"]
    for _ in range(80):
        prices = [f"{rng.uniform(9, 11):.1f}" for _ in range(4)]
        fields = [
            str(days_ago(rng.randrange(50))),
            "x",
            rng.choice(["XA", "xa", '"XA"']),
            "1d",
        ]
        fields += prices
        if rng.random() < 0.4:
            bad_values = [
                *BAD_NUMERIC_STRINGS,
                "0",
                "-1",
                "4h",
                "2026-02-30",
                "2026-3-01",
                "1,2",
                "+5",
                "5\r",
            ]
            fields[rng.randrange(8)] = rng.choice(bad_values)
        lines.append(",".join(fields[: rng.choice([0, 7, *[8] * 10])]))
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])


def _generate_snapshot_file(rng: random.Random) -> str:
    entries = []
    for _ in range(rng.randrange(8)):
        bad_values = [
            None,
            5,
            "5",
            True,
            [],
            {},
            "",
            "2026-02-30",
            "2026-03-01T10:00:00",
            [1, None],
        ]
        entry = {
            "timestamp": _generate_run_time(rng).astimezone(MARKET_ZONE).isoformat(),
            "et_date": str(days_ago(rng.randrange(9))),
            "label": "pre",
            "account": {
                "equity": rng.choice([50_000.1, 1e22, *bad_values]),
                "cash": rng.random(),
            },
            "positions": [{"symbol": "AA", "qty": rng.choice(bad_values)}],
            "open_orders": [],
            "note": "ignored",
        }
        entry[rng.choice(list(entry))] = rng.choice(bad_values)
        entries.append(dict(rng.sample(list(entry.items()), 6)))
    text = json.dumps(entries, indent=rng.choice([None, 2]))
    malformed_texts = [
        text[:-1],
        f"{text}\n>>>>>>> main",
        f"{text},{text}",
        f"{text}]",
        "{}",
        "null",
        " ",
    ]
    malformed_texts += [
        json.dumps([*entries, element]) for element in (None, 3, "{}", "", [], math.nan)
    ]
    return rng.choice([f" {text}\n", text, rng.choice(malformed_texts)])


def _generate_export_file(rng: random.Random) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(EXPORT_FIELDS)
    for _ in range(rng.randrange(12)):
        bad_times = [
            "",
            "2025-02-30 10:00:00",
            "2025-9-01 10:00:00",
            "2025-09-01 24:00:00",
        ]
        bad_times += [
            "2025-09-01T10:00:00",
            " 2025-09-01 10:00:00",
            "2025-09-01 10:00:00.5",
        ]
        times = ["2025-10-05 02:30:00", "2025-09-01 19:59:55"] * 2 + [
            rng.choice(bad_times)
        ]
        record = dict.fromkeys(EXPORT_FIELDS, "") | {
            "created_at": rng.choice(times),
            "filled_at": rng.choice(times),
            "symbol": rng.choice(TRADED_SYMBOLS),
            "side": rng.choice(["buy", "SELL"]),
            "qty": rng.choice(["2.75", "10", *BAD_NUMERIC_STRINGS]),
            "status": rng.choice(["new", "filled", ""]),
            "client_order_id": rng.choice(EDGE_CASE_KEYS),
            "id": rng.choice(["", *"abcdef"]),
        }
        writer.writerow(
            [*record.values(), "extra"][: rng.choice([5, 13, 15, *[14] * 9])]
        )
    return buffer.getvalue() + rng.choice(
        ["", '2025-09-01 19:59:55,,,AA,buy,,,,,,,,"cut, off']
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, with about a third of rows skewed to account 1 and symbol ``HOT``."""
    rng = random.Random(seed)
    days = [days_ago(age) for age in range(-1, 450)]
    sessions = [
        session(day, "13:00" if day != AS_OF and rng.random() < 0.2 else "16:00")
        for day in days
        if day.weekday() < 5 and (day == AS_OF or rng.random() < 0.95)
    ]
    flags = [None, False, *[True] * 6]
    assets = [make_asset("HOT")] + [
        make_asset(symbol, tradable=rng.choice(flags), easy_to_borrow=rng.choice(flags))
        for symbol in SYMBOLS[1:-1]
    ]
    launches = [
        make_run_request(
            rng.choice([1] * 20 + [*ACCOUNT_IDS]),
            _generate_run_time(rng),
            rng.choice(flags[:3]),
        )
        for _ in range(600)
    ]
    run_records = [
        make_run_record(
            rng.choice(ACCOUNT_IDS),
            days_ago(rng.randrange(12)),
            et_run_time=new_york_time(AS_OF, rng.choice(["14:00", "14:00:00.000001"])),
            account_equity=rng.choice([math.nan, -math.inf, rng.random()]),
            dry_run=rng.random() < 0.3,
            any_failure=rng.random() < 0.4,
        )
        for _ in range(400)
    ]
    file_generators = {
        "ohlc_csv": _generate_price_file,
        "snapshot_log": _generate_snapshot_file,
        "orders_csv": _generate_export_file,
    }
    files = [
        make_landing_file(
            kind, content, rng.choice([None, 1, 1, 2]), days_ago(rng.randrange(3))
        )
        for kind, generate_file in file_generators.items()
        for content in [
            None,
            "",
            *[generate_file(rng) for _ in range(6 if kind == "ohlc_csv" else 60)],
        ]
    ]
    return _generate_settings_tables(rng) | {
        "raw_bars": _generate_bars(rng),
        "assets": assets,
        "market_sessions": sessions,
        "broker_orders": _generate_orders(rng, launches),
        "snapshots": _generate_snapshots(rng),
        "run_requests": launches + rng.sample(launches, 100),
        "run_records": run_records,
        "landing_files": files,
    }
