-- uses: bulk_source, keyed_fetch
SELECT *, row_number() OVER (ORDER BY run_date NULLS FIRST, written_by, source_id, item_index) AS write_no
FROM (
    SELECT 'stored' AS written_by, * FROM station_state
    UNION ALL BY NAME
    SELECT 'bulk' AS written_by, run_date, response_id AS source_id, item_index, station_id, data, last_updated
    FROM bulk_source
    UNION ALL BY NAME
    SELECT 'recovered' AS written_by, run_date, requested_id AS source_id, station_id, data, last_updated
    FROM keyed_fetch
    WHERE recovered
)
