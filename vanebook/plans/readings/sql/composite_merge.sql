-- uses: final_deliveries
SELECT *, 'kept' AS merge_action FROM reading_history ANTI JOIN final_deliveries USING (station_id, observed_at)
UNION ALL
SELECT station_id, observed_at, s.temperature, s.humidity, h.wind_speed, h.precipitation, h.remark, 'updated'
FROM reading_history h JOIN final_deliveries s USING (station_id, observed_at)
UNION ALL
SELECT * EXCLUDE (delivery_id, received_at), 'inserted'
FROM (
    SELECT * FROM final_deliveries ANTI JOIN reading_history USING (station_id, observed_at)
    UNION ALL
    SELECT DISTINCT ON (delivery_id) * FROM station_readings WHERE station_id IS NULL OR observed_at IS NULL
)
