-- uses: final_deliveries
WITH source AS (
    SELECT * EXCLUDE (delivery_id, received_at) FROM final_deliveries WHERE observed_at::DATE = DATE '2024-01-15'
)
SELECT * FROM source
UNION ALL
SELECT * FROM reading_history ANTI JOIN source USING (station_id, observed_at)
