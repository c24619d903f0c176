-- uses: checked_responses
SELECT run_date, bool_or(endpoint = 'roster') AS has_roster, bool_or(endpoint = 'bulk') AS has_bulk
FROM checked_responses
WHERE verdict = 'sound'
GROUP BY run_date
