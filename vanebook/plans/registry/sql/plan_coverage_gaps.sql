-- uses: days_of_plans
WITH neighbours AS (
    SELECT object_id, day, lead(day, 1, DATE '2024-06-16') OVER (PARTITION BY object_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT object_id, day FROM days_of_plans)
)
SELECT object_number, day + 1 AS gap_from, next_day - 1 AS gap_to, (next_day - day - 1)::INT AS n_days,
       next_day = DATE '2024-06-16' AS ongoing
FROM neighbours JOIN registry_objects USING (object_id)
WHERE next_day > day + 1
