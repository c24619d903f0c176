SELECT * FROM station_readings
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY delivery_id DESC) = 1
