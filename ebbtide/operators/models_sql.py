"""DuckDB reference queries used to test the jobs in ``models`` with their default arguments."""

from ebbtide.operators.signals_sql import LAGGED_ROWS_SQL, TIME_SPLIT_SQL

LAG_REGRESSION_SQL = f"""
WITH samples AS ({TIME_SPLIT_SQL}), fits AS (
    SELECT symbol, count(*) AS n_train, regr_slope(log_return, lag_return) AS slope,
        regr_intercept(log_return, lag_return) AS intercept
    FROM samples WHERE in_sample
    GROUP BY symbol HAVING count(*) >= 30 AND stddev_samp(lag_return) > 1e-12
)
SELECT symbol, n_train, count(*) AS n_test, slope, intercept,
    sqrt(avg((log_return - slope * lag_return - intercept) ** 2)) AS test_rmse,
    sqrt(avg(log_return ** 2)) AS zero_rmse,
    exp(sum(if(slope * lag_return + intercept < -1e-12, -1, 1) * log_return)) - 1 AS test_return
FROM fits JOIN samples USING (symbol) WHERE NOT in_sample
GROUP BY symbol, n_train, slope, intercept
"""

WALK_FORWARD_REGRESSION_SQL = f"""
WITH usable AS (SELECT *, date_trunc('month', et_date) AS month FROM ({LAGGED_ROWS_SQL})),
fits AS (
    SELECT symbol, months.month, count(*) AS n_train, regr_slope(log_return, lag_return) AS slope,
        regr_intercept(log_return, lag_return) AS intercept
    FROM (SELECT DISTINCT symbol, month FROM usable) AS months JOIN usable USING (symbol)
    WHERE et_date < months.month
    GROUP BY 1, 2 HAVING count(*) >= 60 AND stddev_samp(lag_return) > 1e-12
)
SELECT symbol, et_date, n_train, slope, intercept,
    slope * lag_return + intercept AS predicted_return, log_return
FROM usable JOIN fits USING (symbol, month)
"""
