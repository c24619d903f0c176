-- uses: listed_stations, sound_dates
WITH rosters AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run FROM sound_dates WHERE has_roster
), one_sided AS (
    SELECT r.run_date, station_id, previous_run, min(l.run_date) AS listed_on
    FROM rosters r JOIN listed_stations l ON l.run_date IN (r.run_date, previous_run)
    WHERE previous_run IS NOT NULL
    GROUP BY r.run_date, station_id, previous_run
    HAVING count(*) = 1
)
SELECT run_date, station_id, previous_run,
       CASE WHEN listed_on = previous_run THEN 'removed'
            WHEN EXISTS (SELECT 1 FROM listed_stations WHERE station_id = o.station_id AND run_date < o.previous_run)
            THEN 'returned'
            ELSE 'added' END AS change_kind
FROM one_sided o
