SELECT date_trunc('hour', observed_at) AS hour_start, count(DISTINCT delivery_id) AS n_deliveries,
       count(DISTINCT delivery_id) FILTER (received_at > observed_at + INTERVAL 1 HOUR) AS n_late,
       min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS min_temperature,
       max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS max_temperature
FROM station_readings
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY hour_start
