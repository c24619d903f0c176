-- uses: payload_measures
WITH source AS (
    SELECT station_id, last_updated AS observed_at, temperature, humidity, wind_speed, precipitation
    FROM bulk_source JOIN payload_measures USING (data)
    WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, last_updated ORDER BY run_date DESC, response_id DESC, item_index DESC) = 1
)
SELECT source.*, remark FROM source LEFT JOIN reading_history USING (station_id, observed_at)
UNION ALL
SELECT * FROM reading_history ANTI JOIN source USING (station_id, observed_at)
