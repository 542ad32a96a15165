import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from ebbtide.operators.fills import wrong_side_positions
from ebbtide.operators.portfolio_sql import RESOLVED_WEIGHTS_SQL
from ebbtide.plans.replay import _group_quotes_by_period, account_replay
from ebbtide.settings import AS_OF, Settings
from ebbtide.sources.bars import load_bars
from ebbtide.sources.bars_sql import CLEAN_BARS_SQL
from tests.helpers import (
    make_account,
    assert_same_rows,
    make_asset,
    make_bar,
    make_daily_bars,
    days_ago,
    make_universe_rows,
    new_york_time,
    make_order,
    collect_sorted_rows,
    run_sql,
    session,
    write_tables,
)

COLUMNS = ["account_id", "et_date", "n_fills", "cash", "gross_value", "equity"]
HOLDINGS_SQL = f"""
SELECT account_id, symbol, weight, tradable IS TRUE AND weight > 0 AS is_traded,
    shortable IS TRUE AND easy_to_borrow IS TRUE AND long_only IS NOT TRUE AS can_short
FROM ({RESOLVED_WEIGHTS_SQL}) JOIN accounts USING (account_id) LEFT JOIN assets USING (symbol)
ORDER BY account_id, symbol
"""


def reference_replay(data_dir: str, start: date) -> list[dict]:
    closes = defaultdict(dict)
    holdings_by_account = defaultdict(list)
    for row in run_sql(CLEAN_BARS_SQL, data_dir).to_pylist():
        closes[row["symbol"]][row["et_date"].toordinal()] = row["close"]
    for holding in run_sql(HOLDINGS_SQL, data_dir).to_pylist():
        holdings_by_account[holding["account_id"]].append(holding)
    sessions = set(
        run_sql("SELECT et_date FROM market_sessions", data_dir)["et_date"].to_pylist()
    )

    daily_rows = []
    for account_id, holdings in holdings_by_account.items():
        cash, equity, shares, marks = 50_000.0, 50_000.0, defaultdict(int), {}
        for day in range(start.toordinal(), AS_OF.toordinal()):
            n_fills = 0
            is_session = date.fromordinal(day) in sessions
            for holding in holdings:
                symbol, history = holding["symbol"], closes[holding["symbol"]]
                marks[symbol] = history.get(day, marks.get(symbol, 0.0))
                recent_closes = [
                    history[past_day]
                    for past_day in range(day - 14, day)
                    if past_day in history
                ]
                if not (
                    is_session
                    and holding["is_traded"]
                    and len(recent_closes) > 1
                    and day in history
                ):
                    continue
                target_qty = max(
                    math.floor(equity * 0.95 * holding["weight"] / recent_closes[-1]), 0
                )
                if recent_closes[-1] > recent_closes[-2]:
                    target_qty = -target_qty if holding["can_short"] else 0
                if target_qty * shares[symbol] < 0:
                    target_qty = 0
                n_fills += target_qty != shares[symbol]
                cash -= (target_qty - shares[symbol]) * history[day]
                shares[symbol] = target_qty
            if is_session:
                market_values = [qty * marks[symbol] for symbol, qty in shares.items()]
                equity = round(cash + sum(market_values), 4)
                metrics = [n_fills, cash, sum(map(abs, market_values)), equity]
                daily_rows.append(
                    dict(zip(COLUMNS, [account_id, date.fromordinal(day), *metrics]))
                )
    return daily_rows


def test_replay_matches_reference_implementation(spark, data_dir):
    expected = reference_replay(data_dir, Settings().lookback_start(AS_OF))
    assert any(row["n_fills"] for row in expected)
    assert_same_rows(account_replay(spark, data_dir), expected, tolerance=1e-3)


def test_periods_may_span_arrow_batches(spark, awkward_dir):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "3")
    try:
        replay_df = account_replay(
            spark, awkward_dir, settings=Settings(lookback_years=1)
        )
    finally:
        spark.conf.unset(conf_key)
    expected = reference_replay(awkward_dir, days_ago(365))
    assert_same_rows(replay_df, expected, tolerance=1e-3)


def test_replay_matches_hand_computed_week(spark, tmp_path, output_dir):
    # There is a session without a bar four days ago, and a bar without a session three days ago.
    closes = {9: 101.0, 8: 100.0, 7: 110.0, 6: 105.0, 5: 100.0, 3: 90.0, 1: 80.0}
    data_dir = write_tables(
        tmp_path,
        accounts=[
            make_account(1, equity=None),
            make_account(2, long_only=True),
            make_account(3),
            make_account(4),
        ],
        universe=make_universe_rows(1, "A")
        + make_universe_rows(2, "A")
        + make_universe_rows(3, "unknown"),
        assets=[make_asset("A")],
        raw_bars=[make_bar("A", days_ago(age), close) for age, close in closes.items()],
        market_sessions=[session(days_ago(age)) for age in (7, 6, 5, 4, 2, 1, 0)],
    )
    settings = Settings(starting_capital=1_000.0, position_fraction=1.0)

    account_replay(spark, data_dir, output_dir, days_ago(5), settings)
    daily_rows = collect_sorted_rows(
        account_replay(spark, data_dir, output_dir, AS_OF, settings)
    )

    assert [row[2:] for row in daily_rows[:6]] == [
        (1, -100.0, 1_100.0, 1_000.0),
        (1, 950.0, 0.0, 950.0),
        (1, 50.0, 900.0, 950.0),
        (0, 50.0, 900.0, 950.0),
        (0, 50.0, 810.0, 860.0),
        (0, 50.0, 720.0, 770.0),
    ]
    assert {row[2:] for row in daily_rows if row[0] > 2} == {(0, 1_000.0, 0.0, 1_000.0)}
    fills = spark.read.parquet(f"{output_dir}/replay_fills/as_of={AS_OF}")
    assert collect_sorted_rows(
        fills, "account_id", "et_date", "transition", "qty", "price"
    )[:5] == [
        (1, days_ago(7), "open", 10, 110.0),
        (1, days_ago(6), "flip", -10, 105.0),
        (1, days_ago(5), "open", 9, 100.0),
        (2, days_ago(7), "open", 10, 110.0),
        (2, days_ago(6), "shortable_skip", -10, 105.0),
    ]
    assert len(list(Path(output_dir, "replay_days").iterdir())) == 2


def test_quote_maps_omit_missing_values(spark, tmp_path):
    # Of the three sessions, the first has no signal yet, and the second has no bar.
    closes = {5: 100.0, 4: 110.0, 3: 90.0, 1: 80.0}
    raw_bars = [make_bar("A", days_ago(age), close) for age, close in closes.items()]
    bars = load_bars(spark, write_tables(tmp_path, raw_bars=raw_bars))

    (quotes,) = _group_quotes_by_period(
        bars, [days_ago(age) for age in (4, 2, 1)], Settings()
    ).collect()

    assert quotes.asDict() == {
        "symbol": "A",
        "period": 0,
        "signal": {1: 1, 2: 1},
        "prev_close": {1: 90.0, 2: 90.0},
        "close": {0: 110.0, 2: 80.0},
        "mark": {0: 110.0, 1: 90.0, 2: 80.0},
    }


def test_quotes_plan_has_one_scan_and_one_window(spark, sample_dir, capsys):
    _group_quotes_by_period(
        load_bars(spark, sample_dir), [days_ago(1)], Settings()
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and plan.count("Window [") == 1


def test_replay_handles_duplicate_rows_and_null_keys(spark, tmp_path):
    closes = [101.0, 100.0, 110.0, 105.0]
    data_dir = write_tables(
        tmp_path,
        accounts=[
            make_account(1),
            make_account(1),
            make_account(2),
            make_account(None),
        ],
        universe=make_universe_rows(1, "A")
        + make_universe_rows(2, "A", None)
        + make_universe_rows(None, "A"),
        assets=[make_asset("A"), make_asset(None)],
        raw_bars=make_daily_bars("A", closes) * 2 + make_daily_bars(None, closes),
        market_sessions=[session(days_ago(age)) for age in (2, 1, 1)],
    )
    settings = Settings(starting_capital=1_000.0, position_fraction=1.0)

    # A duplicate account row doubles the position, and a null symbol's allocation stays in cash.
    assert collect_sorted_rows(account_replay(spark, data_dir, settings=settings)) == [
        (1, days_ago(2), 2, -1_200.0, 2_200.0, 1_000.0),
        (1, days_ago(1), 2, 900.0, 0.0, 900.0),
        (2, days_ago(2), 1, 450.0, 550.0, 1_000.0),
        (2, days_ago(1), 1, 975.0, 0.0, 975.0),
    ]


@pytest.mark.parametrize("tables", [{}, {"market_sessions": [session(days_ago(1))]}])
def test_replay_returns_no_rows_for_empty_tables(spark, tmp_path, tables):
    assert account_replay(spark, write_tables(tmp_path, **tables)).collect() == []


def test_wrong_side_positions_match_hand_computed_streaks(spark, tmp_path):
    # Over the last eight days, the signal is long eight and four days ago and short otherwise.
    closes = [11.0, 10.0, 12.0, 13.0, 15.0, 14.0, 16.0, 17.0, 20.0, 19.0]

    def make_past_order(symbol: str, age: int, **overrides) -> dict:
        return make_order(
            1, symbol, created_at=new_york_time(days_ago(age), "15:00"), **overrides
        )

    partial_fill = {"filled_qty": "4", "filled_avg_price": "15"}
    data_dir = write_tables(
        tmp_path,
        universe=make_universe_rows(1, "A", "A"),
        raw_bars=make_daily_bars("A", closes) + make_daily_bars("B", closes),
        market_sessions=[session(days_ago(age)) for age in (8, 7, 6, 5, 4, 3, 1, 0)],
        broker_orders=[
            *[
                make_past_order(symbol, 8, filled_qty="10", filled_avg_price="12")
                for symbol in "AB"
            ],
            *[
                make_past_order("A", 7, status="rejected", client_order_id="rebal-x")
                for _ in range(2)
            ],
            make_past_order(
                "A", 6, side="sell", client_order_id="rebal-y", **partial_fill
            ),
            make_past_order("A", 5, status="rejected", client_order_id="by hand"),
        ],
    )

    assert collect_sorted_rows(wrong_side_positions(spark, data_dir)) == [
        (1, "A", days_ago(7), days_ago(5), 3, 10, 2, 10 * 2 - 6 * 1 + 6 * 2, False),
        (1, "A", days_ago(3), days_ago(1), 2, 6, 0, 6 * 2, True),
    ]
