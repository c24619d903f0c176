-- uses: sound_items
SELECT response_id, item_index, run_date, station_id FROM sound_items WHERE endpoint = 'roster'
