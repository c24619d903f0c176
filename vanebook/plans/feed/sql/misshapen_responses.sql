-- uses: checked_responses
SELECT endpoint, response_id, run_date, body
FROM checked_responses
WHERE verdict = 'wrong_shape' AND endpoint <> 'station'
