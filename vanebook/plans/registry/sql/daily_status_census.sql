-- uses: days_in_status
SELECT day AS census_day, status_code, count(*) AS n_objects FROM days_in_status GROUP BY day, status_code
