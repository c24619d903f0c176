-- uses: final_deliveries
SELECT * EXCLUDE (delivery_id, received_at), delivery_id FROM final_deliveries
UNION ALL
SELECT *, NULL FROM reading_history ANTI JOIN final_deliveries USING (station_id, observed_at)
