"""DuckDB reference queries used to test the default output of the ``bars`` jobs."""

VALID_BARS_SQL = """
SELECT *, timezone('America/New_York', ts)::DATE AS et_date
FROM raw_bars WHERE isfinite(close) AND close > 0
"""

CLEAN_BARS_SQL = f"""
SELECT symbol, et_date,
    if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
    if(isnan(low), NULL, low) AS low, close, if(isnan(volume), NULL, volume) AS volume
FROM ({VALID_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol, et_date ORDER BY ts DESC, seq DESC) = 1
"""

LOOKBACK_BARS_SQL = f"""
SELECT * FROM ({CLEAN_BARS_SQL}) WHERE et_date BETWEEN DATE '2021-03-31' AND DATE '2026-03-30'
"""

LISTED_BARS_SQL = f"""
SELECT * FROM ({LOOKBACK_BARS_SQL}) WHERE symbol IN (SELECT symbol FROM universe)
"""

BAR_COVERAGE_SQL = f"""
SELECT symbol, n_accounts, count(et_date) AS n_bars, min(et_date) AS first_date,
    max(et_date) AS last_date, count(et_date) > 0 AS has_bars
FROM (SELECT symbol, count(DISTINCT account_id) AS n_accounts FROM universe GROUP BY symbol)
LEFT JOIN ({LOOKBACK_BARS_SQL}) USING (symbol)
GROUP BY symbol, n_accounts
"""

BAR_QUALITY_SQL = f"""
WITH raw AS (
    SELECT symbol, count(*) AS n_raw,
        count(DISTINCT timezone('America/New_York', ts)::DATE) AS n_dates
    FROM raw_bars GROUP BY symbol
), valid AS (
    SELECT symbol, sum(n)::BIGINT AS n_valid, count(*) FILTER (n_closes > 1) AS n_revised
    FROM (
        SELECT symbol, et_date, count(*) AS n, count(DISTINCT close) AS n_closes
        FROM ({VALID_BARS_SQL}) GROUP BY ALL
    ) GROUP BY symbol
), kept AS (
    SELECT symbol, count(*) AS n_kept,
        count(*) FILTER (et_date NOT IN (SELECT et_date FROM market_sessions)) AS n_off,
        count(*) FILTER (close < low OR close > high) AS n_bad
    FROM ({CLEAN_BARS_SQL}) GROUP BY symbol
)
SELECT symbol, n_raw, n_raw - coalesce(n_valid, 0) AS n_invalid, coalesce(n_kept, 0) AS n_days,
    coalesce(n_valid - n_kept, 0) AS n_superseded, coalesce(n_revised, 0) AS n_revised_days,
    n_dates - coalesce(n_kept, 0) AS n_lost_days, coalesce(n_off, 0) AS n_off_calendar,
    coalesce(n_bad, 0) AS n_bad_range
FROM raw LEFT JOIN valid USING (symbol) LEFT JOIN kept USING (symbol)
"""

BAR_GAPS_SQL = f"""
WITH neighbours AS (
    SELECT symbol, lag(et_date) OVER w AS before_date, et_date AS after_date,
        ln(close / lag(close) OVER w) AS gap_return
    FROM ({CLEAN_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY et_date)
)
SELECT symbol, before_date, after_date, min(et_date) AS first_missing,
    max(et_date) AS last_missing, count(*) AS n_missing, gap_return
FROM neighbours JOIN market_sessions ON et_date > before_date AND et_date < after_date
GROUP BY ALL
"""
