"""DuckDB reference queries used to test the ``correlation`` jobs with default parameters."""

from ebbtide.operators.signals_sql import SIGNAL_SERIES_SQL

PAST_YEAR_SQL = (
    f"SELECT * FROM ({SIGNAL_SERIES_SQL}) WHERE et_date >= DATE '2025-03-31'"
)

CORRELATED_PAIRS_SQL = f"""
WITH moves AS (SELECT * FROM ({PAST_YEAR_SQL}) WHERE log_return IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
    corr(a.log_return, b.log_return) AS correlation
FROM moves AS a JOIN moves AS b ON a.et_date = b.et_date AND a.symbol < b.symbol
GROUP BY 1, 2
HAVING n_days >= 60 AND correlation >= 0.7
    AND least(stddev_samp(a.log_return), stddev_samp(b.log_return)) > 1e-12
"""

CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS source, unnest([symbol_b, symbol_a]) AS target
    FROM ({CORRELATED_PAIRS_SQL})
), reach (symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM ({PAST_YEAR_SQL})
    UNION
    SELECT symbol, target FROM reach JOIN links ON other = source
)
SELECT *, count(*) OVER (PARTITION BY cluster_symbol) AS cluster_size
FROM (SELECT symbol, min(other) AS cluster_symbol FROM reach GROUP BY symbol)
"""
