-- uses: missing_stations
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, requested_id ORDER BY response_id) AS try_no
    FROM checked_responses
    WHERE endpoint = 'station'
), chances AS (
    SELECT DISTINCT station_id, run_date, 'bulk' AS outcome, NULL AS item FROM bulk_source
    UNION ALL
    SELECT requested_id, run_date, 'retry', arg_min(items[1], try_no)
    FROM tries JOIN sound_dates USING (run_date)
    WHERE has_bulk AND verdict = 'sound' AND try_no <= 6
    GROUP BY requested_id, run_date
), failures AS (
    SELECT f.station_id, f.run_date AS opened_run, c.run_date AS closed_run, c.outcome, c.item
    FROM (FROM missing_stations ANTI JOIN chances USING (run_date, station_id)) f
    LEFT JOIN chances c ON c.station_id = f.station_id AND c.run_date > f.run_date
    QUALIFY row_number() OVER (PARTITION BY f.station_id, f.run_date ORDER BY c.run_date, c.outcome) = 1
)
SELECT station_id, opened_run, coalesce(outcome, 'open') AS outcome, closed_run,
       (SELECT count(*) FROM sound_dates WHERE has_bulk AND run_date > opened_run
          AND (closed_run IS NULL OR run_date < closed_run + (failures.outcome = 'retry')::INT))::INT AS n_asked,
       item.station_id AS answered_id, item.data, item.last_updated
FROM failures
QUALIFY row_number() OVER (PARTITION BY station_id, closed_run ORDER BY opened_run) = 1
