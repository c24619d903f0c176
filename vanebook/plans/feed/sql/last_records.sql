-- uses: bulk_source
SELECT * FROM bulk_source
QUALIFY row_number() OVER (PARTITION BY run_date, station_id ORDER BY response_id DESC, item_index DESC) = 1
