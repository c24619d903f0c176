-- uses: state_after_bulk
SELECT * FROM (
    SELECT l.station_id,
           CASE WHEN s.station_id IS NULL THEN 'never_loaded'
                WHEN last_updated IS NULL THEN 'undated'
                WHEN last_updated < TIMESTAMP '2024-01-15' THEN 'stale'
                WHEN last_updated >= TIMESTAMP '2024-01-17' THEN 'future' END AS problem,
           last_updated, (run_date - last_updated::DATE)::INT AS age_days
    FROM listed_stations l LEFT JOIN state_after_bulk s ON s.station_id = l.station_id
    WHERE run_date = DATE '2024-01-16')
WHERE problem IS NOT NULL
