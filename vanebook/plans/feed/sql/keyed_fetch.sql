-- uses: recovery_requests, checked_responses
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, requested_id ORDER BY response_id) AS try_no
    FROM checked_responses
    WHERE endpoint = 'station'
), answers AS (
    SELECT run_date, requested_id, min(try_no) AS try_no, arg_min(items[1], try_no) AS item
    FROM tries
    WHERE verdict = 'sound' AND try_no <= 6
    GROUP BY run_date, requested_id
)
SELECT run_date, requested_id, url, coalesce(try_no, 6)::INT AS n_tries, try_no IS NOT NULL AS recovered,
       item.station_id, item.data, item.last_updated
FROM recovery_requests LEFT JOIN answers USING (run_date, requested_id)
