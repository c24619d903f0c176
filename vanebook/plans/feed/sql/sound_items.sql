-- uses: checked_responses
SELECT endpoint, response_id, item.item_index, run_date, item.station_id, item.data, item.last_updated
FROM (SELECT endpoint, response_id, run_date, unnest(items) AS item FROM checked_responses WHERE verdict = 'sound')
