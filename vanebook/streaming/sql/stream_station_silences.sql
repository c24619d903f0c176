SELECT station_id, observed_at AS silent_from,
       lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS silent_to
FROM (SELECT DISTINCT station_id, observed_at FROM station_readings)
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY coalesce(silent_to, max(observed_at) OVER ()) > observed_at + INTERVAL 24 HOUR
