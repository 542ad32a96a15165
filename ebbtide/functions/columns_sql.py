"""DuckDB SQL expression templates shared across jobs. Each has ``str.format`` placeholders."""

PLAIN_DECIMAL_SQL = r"""
CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast({0} AS DOUBLE))
     THEN try_cast({0} AS DOUBLE) END
"""

SHARPE_SQL = (
    "CASE WHEN stddev_samp({0}) > 1e-12 THEN avg({0}) / stddev_samp({0}) ELSE 0 END"
)
WIN_RATE_SQL = "coalesce(avg(({0} > 0)::INT), 0)"
COMPOUND_RETURN_SQL = "coalesce(exp(sum({0})) - 1, 0)"

# Whether the rows matching predicate {0} show mean reversion.
IS_MEAN_REVERTING_SQL = """
coalesce(avg(log_return) FILTER (({0}) AND direction = -1) > 1e-12
    AND avg(log_return) FILTER (({0}) AND direction = 1) < -1e-12, false)
"""

# Absolute value, rounded to eight decimals and then rounded half to even to {1} decimals.
ROUNDED_ABS_SQL = "round_even(round(abs({0}) * 1e8) / 10 ** (8 - {1}), 0) / 10 ** {1}"
