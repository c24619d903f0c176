-- uses: days_of_plans
WITH covered AS (
    SELECT *, min(month) OVER (PARTITION BY object_id) AS cohort_month
    FROM (
        SELECT DISTINCT object_id, date_trunc('month', day)::DATE AS month
        FROM days_of_plans JOIN registry_objects USING (object_id))
), cohorts AS (
    SELECT cohort_month, count(DISTINCT object_id) AS cohort_size,
           unnest(generate_series(cohort_month, DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month
    FROM covered
    GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(object_id) AS n_covered, count(object_id) / cohort_size AS retention
FROM cohorts LEFT JOIN covered USING (cohort_month, month)
GROUP BY cohort_month, month, cohort_size
