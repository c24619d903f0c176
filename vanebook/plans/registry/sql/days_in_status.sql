SELECT DISTINCT object_id, status_code,
       unnest(generate_series(valid_from::DATE, least(valid_to::DATE, DATE '2024-06-15'), INTERVAL 1 DAY))::DATE AS day
FROM object_statuses
