-- uses: missing_stations
SELECT run_date, station_id AS requested_id, 'https://feed.example/station?station_id=' || station_id AS url
FROM missing_stations
