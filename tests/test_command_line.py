from datetime import date, datetime, timezone

from ebbtide.__main__ import build_parser, main
from tests.helpers import make_daily_bars, collect_sorted_rows, write_tables


def test_dates_default_to_today_in_new_york():
    parser = build_parser(now=datetime(2026, 4, 29, 3, tzinfo=timezone.utc))

    assert parser.parse_args(["rebalance_plan", "--data-dir", "x"]).as_of == date(
        2026, 4, 28
    )
    command = "rebalance_run --data-dir x --dry-run --run-time 2026-01-05T15:00"
    args = parser.parse_args(command.split())
    assert args.dry_run and args.run_time == datetime(
        2026, 1, 5, 20, tzinfo=timezone.utc
    )
    assert "sharpe_bootstrap" in parser.format_help()


def test_options_and_settings_are_passed_to_job(spark, tmp_path, output_dir):
    raw_bars = make_daily_bars("A", [1.0] * 500, last_day=date(2020, 12, 31))
    options = "--as-of 2021-01-01 --lookback-years 1 --fees-bps 2 3".split()
    path_options = [
        "--data-dir",
        write_tables(tmp_path, raw_bars=raw_bars),
        "--save-to",
        output_dir,
    ]

    main(["net_of_fees_backtest", *options, *path_options])

    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "fee_bps", "n_trades"
    ) == [(2, 365), (3, 365)]
