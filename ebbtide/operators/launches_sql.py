"""DuckDB reference queries used to test the jobs in ``launches`` with their default arguments."""

LAUNCHES_SQL = """
WITH requests AS (
    SELECT DISTINCT *, timezone('America/New_York', requested_at)::DATE AS et_date FROM run_requests
)
SELECT requests.*, close_ts - INTERVAL 150 MINUTE AS window_start,
    close_ts - INTERVAL 11 MINUTE AS window_end,
    CASE WHEN close_ts IS NULL THEN 'market_closed'
         WHEN requested_at < window_start THEN 'too_early'
         WHEN requested_at > window_end THEN 'missed' ELSE 'in_window' END AS status
FROM requests LEFT JOIN market_sessions AS sessions ON sessions.et_date = requests.et_date
    AND open_ts <= requested_at AND requested_at < close_ts
"""

SUCCESSES_SQL = """
SELECT DISTINCT account_id, et_run_date AS et_date, true AS succeeded
FROM run_records WHERE NOT dry_run AND NOT any_failure
"""

FAILURES_SQL = """
SELECT account_id, et_run_date AS et_date, count(*) AS n_failed
FROM run_records WHERE NOT dry_run AND any_failure GROUP BY ALL
"""

SESSION_WINDOWS_SQL = f"""
SELECT request_id, account_id, et_date, status, window_start, window_end FROM ({LAUNCHES_SQL})
"""

UNPROCESSED_RUNS_SQL = f"""
SELECT account_id, et_date, request_id, requested_at,
    count(*) OVER (PARTITION BY account_id, et_date) AS n_requests,
    coalesce(n_failed, 0) AS n_failed
FROM ({LAUNCHES_SQL}) ANTI JOIN ({SUCCESSES_SQL}) USING (account_id, et_date)
LEFT JOIN ({FAILURES_SQL}) USING (account_id, et_date)
WHERE status = 'in_window' AND dry_run IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY account_id, et_date ORDER BY requested_at, request_id) = 1
"""

MISSED_SESSIONS_SQL = f"""
WITH launches AS ({LAUNCHES_SQL}), expected AS (
    SELECT account_id, et_date
    FROM (SELECT account_id, min(et_date) AS since, max(et_date) AS until FROM launches GROUP BY 1)
    JOIN market_sessions ON et_date BETWEEN since AND until
), live AS (
    SELECT account_id, et_date, bool_or(status = 'in_window') AS in_window
    FROM launches WHERE dry_run IS NOT TRUE GROUP BY ALL
), days AS (
    SELECT *, count(succeeded) OVER (PARTITION BY account_id ORDER BY et_date) AS n_successes
    FROM expected LEFT JOIN live USING (account_id, et_date)
    LEFT JOIN ({SUCCESSES_SQL}) USING (account_id, et_date)
    LEFT JOIN ({FAILURES_SQL}) USING (account_id, et_date)
)
SELECT account_id, et_date,
    CASE WHEN n_failed > 0 THEN 'failed' WHEN in_window THEN 'no_record'
         WHEN in_window IS NOT NULL THEN 'outside_window' ELSE 'not_launched' END AS reason,
    row_number() OVER (PARTITION BY account_id, n_successes ORDER BY et_date) AS streak
FROM days WHERE succeeded IS NULL
"""
