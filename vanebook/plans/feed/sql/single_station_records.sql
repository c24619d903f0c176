-- uses: sound_items
SELECT * EXCLUDE (endpoint, item_index) FROM sound_items WHERE endpoint = 'station'
