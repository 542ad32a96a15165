"""DuckDB reference queries that the tests compare with the ``landing`` jobs' default output."""

from ebbtide.functions.columns_sql import PLAIN_DECIMAL_SQL

PRICE_FILE_BARS_SQL = rf"""
WITH files AS (
    SELECT file_id, file_date, regexp_split_to_array(content, '\r?\n') AS lines
    FROM landing_files WHERE kind = 'ohlc_csv'
), lines AS (
    SELECT file_id, file_date, generate_subscripts(lines, 1) AS line_no,
        string_split(unnest(lines), ',') AS f
    FROM files
), typed AS (
    SELECT file_id, file_date, line_no, f[3] AS symbol, try_cast(f[1] AS DATE) AS bar_date,
        {PLAIN_DECIMAL_SQL.format("f[5]")} AS open, {PLAIN_DECIMAL_SQL.format("f[6]")} AS high,
        {PLAIN_DECIMAL_SQL.format("f[7]")} AS low, {PLAIN_DECIMAL_SQL.format("f[8]")} AS close
    FROM lines
    WHERE line_no > 1 AND len(f) = 8 AND f[3] <> '' AND f[4] = '1d'
        AND regexp_full_match(f[1], '\d\d\d\d-\d\d-\d\d')
)
SELECT symbol, bar_date, open, high, low, close FROM typed WHERE bar_date IS NOT NULL AND close > 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_date ORDER BY file_date DESC, file_id DESC, line_no DESC
) = 1
"""
