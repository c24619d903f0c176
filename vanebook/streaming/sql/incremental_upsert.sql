-- uses: bulk_source
SELECT station_id, data, last_updated FROM bulk_source
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY run_date DESC, response_id DESC, item_index DESC) = 1
UNION ALL
SELECT * FROM station_state ANTI JOIN bulk_source USING (station_id)
