-- uses: state_writes
SELECT station_id, data, last_updated, written_by, run_date, count(run_date) OVER (PARTITION BY station_id) AS n_writes
FROM state_writes
QUALIFY write_no = max(write_no) OVER (PARTITION BY station_id)
