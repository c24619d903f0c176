-- uses: stream_history_merge
SELECT * EXCLUDE (delivery_id) FROM stream_history_merge
