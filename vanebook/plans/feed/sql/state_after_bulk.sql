-- uses: state_writes
SELECT DISTINCT ON (station_id) station_id, data, last_updated
FROM state_writes
WHERE written_by = 'stored' OR (written_by = 'bulk' AND run_date = DATE '2024-01-16')
ORDER BY write_no DESC
