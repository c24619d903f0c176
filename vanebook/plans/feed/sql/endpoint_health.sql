WITH calls AS (
    SELECT 'roster' AS endpoint, run_date, http_status, elapsed_ms FROM roster_responses
    UNION ALL SELECT 'bulk', run_date, http_status, elapsed_ms FROM bulk_responses
    UNION ALL SELECT 'station', run_date, http_status, elapsed_ms FROM station_responses
), runs AS (
    SELECT endpoint, run_date, count(*) AS n_calls, count(*) - count(http_status) AS n_unanswered,
           count(*) FILTER (http_status BETWEEN 400 AND 499) AS n_client_errors,
           count(*) FILTER (http_status >= 500) AS n_server_errors,
           list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS times
    FROM calls
    GROUP BY endpoint, run_date
)
SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS p50_ms, times[(95 * len(times) + 99) // 100] AS p95_ms,
       times[-1] AS max_ms
FROM runs
