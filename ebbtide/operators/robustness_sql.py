"""DuckDB reference queries used to test the ``robustness`` jobs with default parameters."""

from ebbtide.functions.columns_sql import (
    COMPOUND_RETURN_SQL,
    IS_MEAN_REVERTING_SQL,
    SHARPE_SQL,
    WIN_RATE_SQL,
)
from ebbtide.operators.signals_sql import (
    EDGE_GATE_CONDITION_SQL,
    LAGGED_ROWS_SQL,
    SIGNAL_SERIES_SQL,
)
from ebbtide.sources.bars_sql import LOOKBACK_BARS_SQL, VALID_BARS_SQL

STRATEGY_MODES_SQL = f"""
WITH trades AS (
    SELECT symbol, et_date, unnest(['long_short', 'long_only', 'hold']) AS strategy,
        unnest([trade_log_return, long_only_return, log_return]) AS r
    FROM ({SIGNAL_SERIES_SQL})
), curves AS (
    SELECT *, exp(sum(r) OVER (PARTITION BY symbol, strategy ORDER BY et_date)) AS curve FROM trades
), peaks AS (
    SELECT *, greatest(1, max(curve) OVER (PARTITION BY symbol, strategy ORDER BY et_date)) AS peak
    FROM curves
)
SELECT symbol, strategy, count(r) AS n_trades, {WIN_RATE_SQL.format("r")} AS win_rate,
    {COMPOUND_RETURN_SQL.format("r")} AS gross_return,
    {SHARPE_SQL.format("r")} * sqrt(252) AS annual_sharpe,
    coalesce(min(curve / peak - 1) * 100, 0) AS max_drawdown_pct
FROM peaks GROUP BY symbol, strategy
"""

NET_OF_FEES_SQL = f"""
WITH fees AS (SELECT *, unnest([1, 5, 10]) AS fee_bps FROM ({SIGNAL_SERIES_SQL})),
trades AS (SELECT *, trade_log_return - fee_bps / 10000 AS r FROM fees)
SELECT symbol, fee_bps, count(r) AS n_trades, {WIN_RATE_SQL.format("r")} AS win_rate,
    {COMPOUND_RETURN_SQL.format("r")} AS net_return,
    {SHARPE_SQL.format("r")} * sqrt(252) AS annual_sharpe,
    coalesce(10000 * avg(trade_log_return), 0) AS break_even_bps
FROM trades GROUP BY symbol, fee_bps
"""

DELAYED_FILLS_SQL = f"""
WITH trades AS (
    SELECT symbol, trade_log_return AS prompt, lag(signal) OVER w * log_return AS delayed
    FROM ({SIGNAL_SERIES_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY et_date)
    QUALIFY row_number() OVER w >= 4
)
SELECT symbol, count(*) AS n_trades, exp(sum(prompt)) - 1 AS prompt_return,
    exp(sum(delayed)) - 1 AS delayed_return,
    {SHARPE_SQL.format("prompt")} * sqrt(252) AS prompt_sharpe,
    {SHARPE_SQL.format("delayed")} * sqrt(252) AS delayed_sharpe
FROM trades GROUP BY symbol
"""

FLIP_RULE_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY et_date) AS day
    FROM ({SIGNAL_SERIES_SQL})
), positions (symbol, day, held) AS (
    SELECT symbol, day, signal FROM days WHERE day = 1
    UNION ALL
    SELECT days.symbol, days.day, if(held = -signal, 0, signal)
    FROM positions JOIN days ON days.symbol = positions.symbol AND days.day = positions.day + 1
), trades AS (SELECT *, held * log_return AS r FROM days JOIN positions USING (symbol, day))
SELECT symbol, count(r) AS n_trades, {WIN_RATE_SQL.format("r")} AS win_rate,
    {COMPOUND_RETURN_SQL.format("r")} AS gross_return,
    {SHARPE_SQL.format("r")} * sqrt(252) AS annual_sharpe, count(*) FILTER (held = 0) AS n_flat,
    {COMPOUND_RETURN_SQL.format("trade_log_return")} AS ideal_return
FROM trades GROUP BY symbol
"""

SIGNAL_REVISIONS_SQL = f"""
WITH first_seen AS (
    SELECT symbol, et_date, arg_min(close, seq) AS seen FROM ({VALID_BARS_SQL}) GROUP BY ALL
), days AS (
    SELECT *, if(lag(seen) OVER w > lag(seen, 2) OVER w, -1, 1) AS seen_signal
    FROM ({SIGNAL_SERIES_SQL}) JOIN first_seen USING (symbol, et_date)
    WINDOW w AS (PARTITION BY symbol ORDER BY et_date)
)
SELECT symbol, count(*) AS n_bars, count(*) FILTER (seen <> close) AS n_revised,
    count(*) FILTER (seen_signal <> signal) AS n_reversed,
    {COMPOUND_RETURN_SQL.format("trade_log_return")} AS backtest_return,
    {COMPOUND_RETURN_SQL.format("seen_signal * log_return")} AS as_seen_return
FROM days GROUP BY symbol
"""

WALK_FORWARD_VALIDATION_SQL = f"""
WITH usable AS ({LAGGED_ROWS_SQL}), quarters AS (
    SELECT symbol, date_trunc('quarter', et_date)::DATE AS quarter_start, count(*) AS n_test,
        {IS_MEAN_REVERTING_SQL.format("true")} AS test_holds, exp(sum(trade_log_return)) - 1 AS test_return
    FROM usable GROUP BY 1, 2
)
SELECT symbol, quarter_start, count(*) AS n_train, n_test,
    {IS_MEAN_REVERTING_SQL.format("true")} AS train_holds, test_holds, test_return
FROM quarters JOIN usable USING (symbol) WHERE et_date < quarter_start
GROUP BY symbol, quarter_start, n_test, test_holds, test_return HAVING count(*) >= 60
"""

ROLLING_EDGE_SQL = f"""
WITH means AS (
    SELECT symbol, et_date, avg(log_return) FILTER (direction = -1) OVER w AS down_mean,
        avg(log_return) FILTER (direction = 1) OVER w AS up_mean
    FROM ({LAGGED_ROWS_SQL})
    WINDOW w AS (PARTITION BY symbol ORDER BY et_date ROWS 62 PRECEDING)
    QUALIFY count(*) OVER w = 63
), verdicts AS (
    SELECT *, coalesce(down_mean > 1e-12 AND up_mean < -1e-12, false) AS edge_holds FROM means
)
SELECT *, NOT edge_holds AND lag(edge_holds, 1, false) OVER (PARTITION BY symbol ORDER BY et_date)
    AS edge_died
FROM verdicts
"""

PARAMETER_SWEEP_SQL = f"""
WITH returns AS (
    SELECT symbol, lookback_years, split_pct, et_date,
        ln(close / lag(close) OVER w) AS log_return, row_number() OVER w - 2 AS place,
        count(*) OVER (PARTITION BY symbol, lookback_years, split_pct) - 2 AS m
    FROM (
        SELECT *, unnest([50, 75, 90]) AS split_pct
        FROM (SELECT *, unnest([1, 3, 5]) AS lookback_years FROM ({LOOKBACK_BARS_SQL}))
    )
    WHERE et_date >= make_date(2026 - lookback_years, 3, 31)
    WINDOW w AS (PARTITION BY symbol, lookback_years, split_pct ORDER BY et_date)
), samples AS (
    SELECT *, if(lag(log_return) OVER w > 0, 1, -1) AS direction,
        CASE WHEN place >= 1 THEN place <= m * split_pct // 100 END AS in_sample
    FROM returns WINDOW w AS (PARTITION BY symbol, lookback_years, split_pct ORDER BY et_date)
)
SELECT symbol, lookback_years, split_pct, count(*) FILTER (in_sample) AS n_in,
    count(*) FILTER (NOT in_sample) AS n_out, {EDGE_GATE_CONDITION_SQL} AS edge_holds,
    coalesce(exp(sum(-direction * log_return) FILTER (in_sample)) - 1, 0) AS in_return,
    coalesce(exp(sum(-direction * log_return) FILTER (NOT in_sample)) - 1, 0) AS out_return
FROM samples GROUP BY symbol, lookback_years, split_pct
"""

HORIZON_EDGE_SQL = f"""
WITH closes AS (
    SELECT symbol, horizon, date_trunc(horizon, et_date) AS period, arg_max(close, et_date) AS close
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS horizon FROM ({LOOKBACK_BARS_SQL}))
    GROUP BY ALL
), returns AS (
    SELECT symbol, horizon, ln(close / lag(close) OVER w) AS r,
        ln(lag(close) OVER w / lag(close, 2) OVER w) AS previous
    FROM closes WINDOW w AS (PARTITION BY symbol, horizon ORDER BY period)
)
SELECT symbol, horizon, count(previous) AS n_periods, avg(r) FILTER (previous <= 0) AS down_mean,
    avg(r) FILTER (previous > 0) AS up_mean,
    CASE WHEN down_mean > 1e-12 AND up_mean < -1e-12 THEN 'reverting'
         WHEN down_mean < -1e-12 AND up_mean > 1e-12 THEN 'momentum' ELSE 'neither' END AS regime
FROM returns GROUP BY symbol, horizon
"""

GATED_HOLDOUT_SQL = f"""
WITH series AS ({SIGNAL_SERIES_SQL}), known AS (
    SELECT *, CASE WHEN lag_return IS NOT NULL THEN
        row_number() OVER (PARTITION BY symbol ORDER BY et_date) - 2
        <= floor(0.75 * (count(*) OVER (PARTITION BY symbol) - 2)) END AS in_sample
    FROM series WHERE et_date < DATE '2025-10-01'
), selection AS (
    SELECT *, count(*) OVER (PARTITION BY passed) AS n_symbols
    FROM (SELECT symbol, {EDGE_GATE_CONDITION_SQL} AS passed FROM known GROUP BY symbol)
), days AS (
    SELECT passed, et_date, n_symbols,
        ln(1 + sum(exp(trade_log_return) - 1) / n_symbols) AS portfolio_return
    FROM selection JOIN series USING (symbol) WHERE et_date >= DATE '2025-10-01'
    GROUP BY passed, et_date, n_symbols
)
SELECT *, 50000 * exp(sum(portfolio_return) OVER (PARTITION BY passed ORDER BY et_date)) AS equity
FROM days
"""
