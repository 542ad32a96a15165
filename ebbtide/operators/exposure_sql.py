"""DuckDB reference queries used to test the ``exposure`` jobs with default parameters."""

from ebbtide.functions.columns_sql import ROUNDED_ABS_SQL
from ebbtide.operators.performance_sql import DAILY_EQUITY_SQL
from ebbtide.operators.portfolio_sql import RESOLVED_WEIGHTS_SQL
from ebbtide.operators.signals_sql import SIGNAL_SERIES_SQL
from ebbtide.sources.broker_sql import POSITIONS_SQL

EXPOSURE_SUMMARY_SQL = f"""
WITH totals AS (
    SELECT account_id, count(symbol) AS n_positions,
        coalesce(sum(abs(market_value)), 0) AS gross_value,
        coalesce(sum(unrealized_pl), 0) AS unrealized_pl,
        min(qty || ' ' || symbol || ' ' || side) AS holding,
        round(coalesce(min(avg_entry_price), 0), 6) AS price
    FROM accounts LEFT JOIN ({POSITIONS_SQL}) USING (account_id) GROUP BY account_id
)
SELECT account_id, n_positions, gross_value, unrealized_pl,
    CASE n_positions WHEN 0 THEN 'flat'
    WHEN 1 THEN format(
        '{{}} @ ${{}}{{:.2f}}', holding, if(price < 0, '-', ''),
        {ROUNDED_ABS_SQL.format("price", 2)}
    )
    ELSE format(
        '{{}} positions, gross ${{:,}}, unrealized {{}}{{:,.2f}}', n_positions,
        ({ROUNDED_ABS_SQL.format("round(gross_value, 6)", 0)})::BIGINT,
        if(round(unrealized_pl, 6) < 0, '-', '+'),
        {ROUNDED_ABS_SQL.format("round(unrealized_pl, 6)", 2)}
    ) END AS position_text
FROM totals
"""

HOLDINGS_BREAKDOWN_SQL = f"""
WITH resolved AS ({RESOLVED_WEIGHTS_SQL}), held AS ({POSITIONS_SQL})
SELECT account_id, symbol, weight, coalesce(side, 'flat') AS side, coalesce(qty, 0) AS qty,
    avg_entry_price, market_value, unrealized_pl
FROM resolved LEFT JOIN held USING (account_id, symbol)
UNION ALL
SELECT account_id, symbol, 0, side, qty, avg_entry_price, market_value, unrealized_pl
FROM held ANTI JOIN resolved USING (account_id)
"""

POSITION_STATE_SQL = f"""
SELECT DISTINCT account_id, symbol, coalesce(signed_qty, 0) AS signed_qty,
    coalesce(available_qty, 0) AS available_qty
FROM universe LEFT JOIN ({POSITIONS_SQL}) USING (account_id, symbol)
"""

POSITION_CHANGES_SQL = """
WITH entries AS (
    SELECT *, lag(seq) OVER (PARTITION BY account_id ORDER BY taken_at, seq) AS previous_seq
    FROM snapshots WHERE positions IS NOT NULL
), held AS (
    SELECT seq, p.symbol, sum(if(p.side = 'short', -abs(p.qty), abs(p.qty)))::BIGINT AS qty
    FROM (SELECT seq, unnest(positions) AS p FROM snapshots)
    WHERE p.symbol IS NOT NULL AND p.qty IS NOT NULL GROUP BY ALL
), held_before AS (
    SELECT entries.seq, symbol, qty FROM entries JOIN held ON held.seq = previous_seq
), compared AS (
    SELECT seq, symbol, coalesce(held_before.qty, 0) AS old_qty, coalesce(held.qty, 0) AS new_qty
    FROM held_before FULL JOIN held USING (seq, symbol)
)
SELECT seq, account_id, taken_at, symbol, old_qty, new_qty,
    CASE WHEN old_qty = 0 THEN 'opened' WHEN new_qty = 0 THEN 'closed'
         WHEN sign(old_qty) <> sign(new_qty) THEN 'flipped' ELSE 'resized' END AS change
FROM compared JOIN entries USING (seq) WHERE previous_seq IS NOT NULL AND old_qty <> new_qty
"""

SYMBOL_EXPOSURE_SQL = f"""
WITH elements AS (
    SELECT account_id, et_date, p.symbol, p.side IS NOT DISTINCT FROM 'short' AS is_short,
        abs(p.market_value) AS value
    FROM (
        SELECT account_id, et_date, unnest(positions) AS p
        FROM snapshots SEMI JOIN ({DAILY_EQUITY_SQL}) USING (seq)
    )
    WHERE p.symbol IS NOT NULL AND isfinite(p.market_value)
)
SELECT symbol, et_date, count(DISTINCT account_id) FILTER (NOT is_short) AS n_long,
    count(DISTINCT account_id) FILTER (is_short) AS n_short,
    coalesce(sum(value) FILTER (NOT is_short), 0) AS long_value,
    coalesce(sum(value) FILTER (is_short), 0) AS short_value, max(value) AS largest_value
FROM elements GROUP BY symbol, et_date
"""

HOLDINGS_RISK_SQL = f"""
WITH held AS (FROM ({POSITIONS_SQL}) WHERE signed_qty <> 0), moves AS (
    SELECT symbol, et_date, exp(log_return) - 1 AS gain,
        arg_max(close, et_date) OVER (PARTITION BY symbol) AS mark
    FROM ({SIGNAL_SERIES_SQL}) QUALIFY gain IS NOT NULL
), losses AS (
    SELECT account_id, et_date, -sum(signed_qty * mark * gain) AS loss
    FROM held JOIN moves USING (symbol) GROUP BY ALL
), worst AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS n FROM losses
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC) <= ceil(n / 20)
), counts AS (
    SELECT account_id, count(*) AS n_positions,
        count(*) FILTER (symbol NOT IN (SELECT symbol FROM moves)) AS n_unmeasured
    FROM held GROUP BY account_id
)
SELECT account_id, n_positions, n_unmeasured, coalesce(max(n), 0) AS n_days,
    min(loss) AS value_at_risk, avg(loss) AS expected_shortfall, max(loss) AS worst_loss
FROM counts LEFT JOIN worst USING (account_id) GROUP BY 1, 2, 3
"""
