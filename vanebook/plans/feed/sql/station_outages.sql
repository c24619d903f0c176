-- uses: missing_stations
WITH runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM sound_dates
    WHERE has_roster AND has_bulk
), marked AS (
    SELECT *, coalesce(lag(run_date) OVER (PARTITION BY station_id ORDER BY run_date) <> previous_run, true) AS opens
    FROM missing_stations JOIN runs USING (run_date)
), streaks AS (
    SELECT *, max(if(opens, run_date, NULL)) OVER (PARTITION BY station_id ORDER BY run_date) AS first_run FROM marked
)
SELECT station_id, first_run, max(run_date) AS last_run, count(*) AS n_runs,
       max(run_date) = (SELECT max(run_date) FROM runs) AS ongoing
FROM streaks
GROUP BY station_id, first_run
