WITH absent AS (
    SELECT station_id, unnest(generate_series(DATE '2024-01-01', DATE '2024-01-15', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT station_id FROM station_state UNION SELECT station_id FROM reading_history)
    EXCEPT
    SELECT station_id, observed_at::DATE FROM reading_history
)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INT AS stretch FROM absent)
GROUP BY station_id, stretch
