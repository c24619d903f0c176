-- uses: final_deliveries
WITH late AS (
    SELECT * EXCLUDE (delivery_id, received_at) FROM final_deliveries
    WHERE observed_at < TIMESTAMP '2024-01-15 12:00:00' AND received_at >= TIMESTAMP '2024-01-15 12:00:00'
)
SELECT *, true AS caught_up FROM late
UNION ALL
SELECT *, false FROM reading_history ANTI JOIN late USING (station_id, observed_at)
