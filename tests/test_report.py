import json
import math
import re
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from ebbtide.functions.columns import format_display_number
from ebbtide.operators import exposure_sql, performance, performance_sql
from ebbtide.plans import report, report_sql
from ebbtide.settings import AS_OF
from ebbtide.sources import broker_sql
from tests.helpers import (
    make_account,
    assert_matches_sql,
    days_ago,
    make_landing_file,
    make_universe_rows,
    make_order,
    make_position,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)

EQUITIES = [49_500.0, 50_500.0, 51_000.0, 51_000.0, 49_980.0, 48_960.0, 50_490.0]


def make_january_snapshots(account_id: int, span: int = 30) -> list[dict]:
    """Build seven snapshots five days apart, with dates capped at ``span`` days after the first."""
    days = [date(2026, 1, 1) + timedelta(days=min(5 * n, span)) for n in range(7)]
    return [
        make_snapshot(account_id, day, equity) for day, equity in zip(days, EQUITIES)
    ]


def test_daily_equity_uses_last_post_snapshot_or_falls_back_to_first(spark, tmp_path):
    labels_by_account = {
        1: ["pre", "post", "post", "market_close"],
        2: ["market_open", "pre"],
    }
    snapshots = [
        make_snapshot(account_id, AS_OF, float(n), label)
        for account_id, labels in labels_by_account.items()
        for n, label in enumerate(labels, 1)
    ] + [make_snapshot(2, AS_OF, math.nan, "post")]

    equity_df = performance.daily_equity(
        spark, write_tables(tmp_path, snapshots=snapshots)
    )

    assert collect_sorted_rows(equity_df, "account_id", "equity") == [
        (1, 3.0),
        (2, 1.0),
    ]


def test_metrics_match_worked_example(spark, tmp_path, output_dir):
    accounts = [make_account(1, 50_490.0), make_account(2, 52_000.0), make_account(3)]
    data_dir = write_tables(
        tmp_path,
        accounts=accounts,
        snapshots=make_january_snapshots(1) + make_january_snapshots(2, span=29),
    )

    report.account_report(spark, data_dir, output_dir)

    metrics_df = spark.read.parquet(f"{output_dir}/report_figures").orderBy(
        "account_id"
    )
    thirty_day_row, short_history_row = metrics_df.collect()
    expected = {
        "total_return_pct": 0.98,
        "annual_return_pct": 12.607051,
        "daily_sharpe": 0.156917,
        "annual_sharpe": 2.490982,
        "sortino": 177.864197,
        "high_water": 51_000,
        "max_drawdown_pct": -4,
        "calmar": 3.151763,
        "win_rate_pct": 50,
        "expectancy": 165,
        "profit_factor": 1.485294,
        "win_loss_ratio": 0.990196,
        "max_win_streak": 2,
        "max_loss_streak": 2,
        "current_streak": 1,
    }
    assert {name: thirty_day_row[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )
    for name in (
        "annual_return_pct",
        "daily_sharpe",
        "annual_sharpe",
        "sortino",
        "calmar",
    ):
        assert short_history_row[name] is None
    assert (
        short_history_row.high_water,
        short_history_row.max_drawdown_pct,
    ) == pytest.approx((52_000, -4))


def test_report_tables_are_partitioned_by_report_date(spark, awkward_dir, output_dir):
    for as_of in (AS_OF, days_ago(1), AS_OF):
        report.account_report(spark, awkward_dir, output_dir, as_of)

    for table, sql in {
        "report_equity": performance_sql.DRAWDOWN_SERIES_SQL,
        "report_holdings": exposure_sql.HOLDINGS_BREAKDOWN_SQL,
        "report_orders": broker_sql.RECENT_ORDERS_SQL,
    }.items():
        output_df = spark.read.parquet(f"{output_dir}/{table}")
        assert set(collect_sorted_rows(output_df, "report_date")) == {
            (days_ago(1),),
            (AS_OF,),
        }
        as_of_df = output_df.filter(F.col("report_date") == AS_OF).drop("report_date")
        assert_matches_sql(as_of_df, sql, awkward_dir)


def test_display_numbers_drop_float_noise_then_round_half_to_even(spark):
    expected_by_value = {
        2.675: "+$2.68",
        2.665: "+$2.66",
        2.6650000001: "+$2.66",
        -1234567.125: "-$1,234,567.12",
        -0.001: "-$0.00",
        -1e-12: "+$0.00",
        None: None,
    }
    columns = [
        format_display_number(
            F.lit(value).cast("double"), 2, currency="$", signed=True, grouped=True
        )
        for value in expected_by_value
    ]
    assert list(spark.range(1).select(columns).first()) == list(
        expected_by_value.values()
    )


def test_documents_include_metrics_holdings_and_orders(spark, tmp_path, output_dir):
    many_symbols = [f"S{n:04}" for n in range(2_500)]
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(1, 50_490.0), make_account(2), make_account(3)],
        snapshots=make_january_snapshots(1),
        universe=make_universe_rows(1, "A", "B|C")
        + make_universe_rows(3, *many_symbols),
        broker_positions=[
            make_position(1, "A", -12, market_value="-1250.5", unrealized_pl="-50.5")
        ],
        broker_orders=[
            make_order(1, "A", side="sell", filled_qty="4", status="expired")
        ],
    )

    documents = collect_sorted_rows(
        report.report_documents(spark, data_dir, output_dir), "account_id", "path"
    )

    assert [account_id for account_id, _ in documents] == [1, 2, 3]
    contents = {
        account_id: Path(urlparse(path).path).read_text("utf-8")
        for account_id, path in documents
    }
    assert {
        "# Account 1 on 2026-03-31",
        "| Equity | $50,490.00 |",
        "| Return per year | +12.61% |",
        "| Position | -12 A short @ $100.00 |",
        "| Current run | 1 win(s) |",
        "| A | 50.0% | short | -12 | $100.00 | -$1,250.50 | -$50.50 |",
        "| B\\|C | 50.0% | flat | 0 | — | — | — |",
        "| 2026-03-30 19:00:00 | A | SELL | 4 | 10 | expired | — |",
    } <= set(contents[1].splitlines())
    assert "No figures yet" in contents[2] and "None in the past week" in contents[2]
    assert re.findall(r"\| (S\d+) \|", contents[3]) == many_symbols
    assert (
        contents[3].index("## Holdings")
        < contents[3].index("S0000")
        < contents[3].index("## Recent")
    )


def test_document_metadata_does_not_scan_every_document(spark, tmp_path, monkeypatch):
    account_ids = range(-5, 10 * spark.sparkContext.defaultParallelism)
    universe = [
        row for n in account_ids for row in make_universe_rows(n, *"ABC"[: n % 4])
    ]
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(n) for n in account_ids],
        snapshots=make_january_snapshots(1),
        universe=universe,
    )
    monkeypatch.setattr(report, "DOCUMENTS_PER_TASK", 6)

    documents = report.report_documents(spark, data_dir, str(tmp_path / "two words"))

    assert (
        sum(name.endswith(".txt") for name in documents.inputFiles())
        < len(account_ids) / 2
    )
    metadata = collect_sorted_rows(documents, "account_id", "path", "n_lines")
    assert [account_id for account_id, _, _ in metadata] == list(account_ids)
    for account_id, path, n_lines in metadata:
        lines = Path(unquote(urlparse(path).path)).read_text("utf-8").splitlines()
        assert (lines[0], len(lines)) == (f"# Account {account_id} on {AS_OF}", n_lines)


def test_empty_accounts_table_produces_no_documents(spark, tmp_path, output_dir):
    assert (
        report.report_documents(spark, write_tables(tmp_path), output_dir).collect()
        == []
    )


def test_backdated_report_excludes_data_after_report_date(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(1, 90_000.0)],
        snapshots=make_january_snapshots(1),
    )

    metrics_df = report.account_report(
        spark, data_dir, output_dir, date(2026, 1, 12), backdated=True
    )

    assert collect_sorted_rows(metrics_df, "equity", "trading_days", "high_water") == [
        (51_000.0, 3, 51_000.0)
    ]
    equity_df = spark.read.parquet(f"{output_dir}/report_equity")
    assert collect_sorted_rows(equity_df, "et_date", "equity")[-1] == (
        date(2026, 1, 12),
        51_000.0,
    )


def test_backfill_matches_point_in_time_reports(spark, awkward_dir, output_dir):
    backfill_df = report.report_backfill(spark, awkward_dir, output_dir)
    assert backfill_df.count() == performance.daily_equity(spark, awkward_dir).count()

    days = [
        day for day, in collect_sorted_rows(backfill_df.select("et_date").distinct())
    ]
    for day in (days[0], days[len(days) // 2], days[-1]):
        point_in_time_sql = f"""
            WITH snapshots AS (FROM main.snapshots WHERE et_date <= '{day}'),
            accounts AS (FROM ({performance_sql.DAILY_EQUITY_SQL}) WHERE et_date = '{day}')
            SELECT * EXCLUDE (total_pnl, position_text) FROM ({report_sql.ACCOUNT_REPORT_SQL})"""
        day_df = backfill_df.filter(F.col("et_date") == day).drop("et_date")
        assert_matches_sql(day_df, point_in_time_sql, awkward_dir)


def test_range_backfill_uses_prior_history_and_preserves_other_dates(
    spark, tmp_path, output_dir
):
    report.report_backfill(
        spark,
        write_tables(tmp_path / "a", snapshots=make_january_snapshots(1)),
        output_dir,
    )
    day = date(2026, 1, 11)
    corrected_dir = write_tables(
        tmp_path / "b",
        snapshots=[*make_january_snapshots(1), make_snapshot(1, day, 1.0)],
    )

    backfill_df = report.report_backfill(spark, corrected_dir, output_dir, day, day)

    assert collect_sorted_rows(backfill_df, "trading_days", "current_streak") == [
        (3, -1)
    ]
    history_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/report_history"), "et_date", "equity"
    )
    assert [equity for _, equity in history_rows] == [*EQUITIES[:2], 1.0, *EQUITIES[3:]]


def test_full_history_orders_logs_by_date_before_snapshots_table(
    spark, tmp_path, output_dir
):
    def make_log_json(*entries: tuple) -> str:
        records = [
            {"et_date": day, "label": label, "account": {"equity": equity}}
            for day, label, equity in entries
        ]
        return json.dumps(records)

    # The truncated file is a synthetic test case.
    contents = {
        "2026-01-09": make_log_json(
            ("2026-01-01", "post", 49_500), ("2026-01-06", "pre", 1), (None, "x", 1)
        ),
        "2026-01-08": make_log_json(
            ("2026-01-01", "post", 2), ("2026-01-06", "pre", 50_500)
        ),
        "2026-01-12": make_log_json(
            ("2026-01-11", "post", 3), ("2026-01-12", "post", None)
        ),
        "2026-01-13": make_log_json(("2025-01-01", "post", 4))[:-1],
    }
    files = []
    for day, content in contents.items():
        files.append(
            make_landing_file("snapshot_log", content, 1, date.fromisoformat(day))
        )
        (tmp_path / "logs/account_id=1").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"logs/account_id=1/log_{day}.json").write_text(content)
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account(1), make_account(2), make_account(3)],
        snapshots=make_january_snapshots(1)[2:] + make_january_snapshots(2),
        landing_files=files,
    )
    daily_report_rows = collect_sorted_rows(
        report.account_report(spark, data_dir), "account_id", *report.MAIN_METRICS
    )

    for archive_dir in (None, str(tmp_path / "logs")):
        full_history_df = report.full_history_report(
            spark, data_dir, output_dir, archive_dir=archive_dir
        )

        first, second = collect_sorted_rows(full_history_df)
        assert (first[:3], second[:3]) == (
            (1, date(2026, 1, 1), 2),
            (2, date(2026, 1, 1), 0),
        )
        assert first[4:] == pytest.approx(daily_report_rows[1][1:]) and second[
            4:
        ] == pytest.approx(first[4:])
        report_dir = f"{output_dir}/full_history/report_date={AS_OF}"
        assert spark.read.parquet(f"{report_dir}/damaged_snapshot_logs").count() == 1
        assert spark.read.parquet(f"{report_dir}/equity").count() == 8 + 8 + 1
