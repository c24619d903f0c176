-- uses: checked_responses
SELECT endpoint, response_id, verdict, n_items FROM checked_responses
