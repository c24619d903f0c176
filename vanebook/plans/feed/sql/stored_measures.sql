-- uses: payload_measures
SELECT station_id, last_updated, m.data IS NOT NULL AS is_object, temperature, humidity, wind_speed, precipitation
FROM station_state s LEFT JOIN payload_measures m ON m.data = s.data
