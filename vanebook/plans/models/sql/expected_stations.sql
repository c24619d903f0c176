-- uses: missing_stations
SELECT l.run_date, l.station_id, m.station_id IS NOT NULL AS was_missing
FROM listed_stations l
LEFT JOIN missing_stations m ON m.run_date = l.run_date AND m.station_id = l.station_id
WHERE l.run_date IN (SELECT run_date FROM sound_dates WHERE has_bulk)
