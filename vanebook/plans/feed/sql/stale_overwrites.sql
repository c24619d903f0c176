-- uses: state_writes
SELECT * FROM (
    SELECT source_id AS response_id, item_index, run_date, station_id,
           lag(last_updated) OVER w AS old_updated, last_updated AS new_updated,
           old_updated IS NOT NULL AND coalesce(last_updated < old_updated, true) AS time_lost,
           lag(data) OVER w IS NOT NULL AND data IS NULL AS data_lost
    FROM state_writes
    WHERE written_by <> 'recovered'
    WINDOW w AS (PARTITION BY station_id ORDER BY write_no))
WHERE time_lost OR data_lost
