-- uses: final_deliveries
WITH source AS (
    SELECT * EXCLUDE (delivery_id, received_at) FROM final_deliveries
    WHERE observed_at::DATE BETWEEN DATE '2024-01-13' AND DATE '2024-01-17'
)
SELECT * FROM source
UNION ALL
SELECT * FROM reading_history ANTI JOIN source USING (station_id, observed_at)
