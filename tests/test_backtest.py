import math

import pytest
from pyspark.sql import functions as F

from ebbtide.operators import portfolio_sql, signals_sql
from ebbtide.plans import backtest
from ebbtide.settings import AS_OF
from tests.helpers import (
    assert_matches_sql,
    closes_from_log_returns,
    days_ago,
    collect_sorted_rows,
)


def test_backtest_partitions_each_table_by_as_of_date(spark, awkward_dir, output_dir):
    for as_of in (AS_OF, days_ago(1), AS_OF):
        backtest.backtest_run(spark, awkward_dir, output_dir, as_of)

    weights_subquery = f"({portfolio_sql.RESOLVED_WEIGHTS_SQL})"
    weights_semi_join = f"SEMI JOIN {weights_subquery} USING (symbol)"
    signals_anti_join = f"ANTI JOIN ({signals_sql.SIGNAL_SERIES_SQL}) USING (symbol)"
    for table, sql in {
        "rejected_accounts": portfolio_sql.WEIGHT_VIOLATIONS_SQL,
        "symbols_without_bars": f"SELECT account_id, symbol, weight FROM {weights_subquery} {signals_anti_join}",
        "sample_buckets": f"FROM ({signals_sql.SAMPLE_BUCKETS_SQL}) {weights_semi_join}",
        "symbol_curves": f"""SELECT * EXCLUDE (price_column)
            FROM ({signals_sql.PRICE_CURVES_SQL}) {weights_semi_join} WHERE price_column = 'close'""",
        "portfolio_curves": portfolio_sql.PORTFOLIO_EQUITY_SQL,
        "portfolio_stats": portfolio_sql.PORTFOLIO_STATS_SQL,
    }.items():
        stored_df = spark.read.parquet(f"{output_dir}/{table}")
        assert set(collect_sorted_rows(stored_df, "as_of")) == {
            (days_ago(1),),
            (AS_OF,),
        }
        assert_matches_sql(
            stored_df.filter(F.col("as_of") == AS_OF).drop("as_of"), sql, awkward_dir
        )


def test_csv_backtest_returns_summary_and_writes_curves(spark, tmp_path, output_dir):
    closes = closes_from_log_returns([-0.01, 0.01] * 10)
    lines = [
        f"{days_ago(30 - n)},,COIN,1d,,,,{close:.9f}" for n, close in enumerate(closes)
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "coin.csv").write_text("\n".join(["t,T,s,i,o,h,l,c", *lines]))

    (summary,) = backtest.csv_backtest(
        spark, str(tmp_path / "files"), output_dir
    ).collect()

    # Only the first trade loses: with no prior return, it defaults to long on a down day.
    assert summary[:5] == ("COIN", 21, True, 0.95, pytest.approx(math.expm1(0.18)))
    curve_df = spark.read.parquet(f"{output_dir}/price_file_curves")
    assert collect_sorted_rows(curve_df, "bar_date", "cum_log_return")[-1] == (
        days_ago(10),
        pytest.approx(0.18),
    )
