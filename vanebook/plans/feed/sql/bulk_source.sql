-- uses: sound_items
SELECT * EXCLUDE (endpoint) FROM sound_items WHERE endpoint = 'bulk'
