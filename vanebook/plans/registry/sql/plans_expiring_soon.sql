-- uses: unended_inactive_periods
WITH last_plans AS (
    SELECT * FROM object_plans
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY valid_to DESC NULLS FIRST, plan_id DESC) = 1
)
SELECT object_number, plan_id, valid_to::DATE AS last_day, (valid_to::DATE - DATE '2024-06-15')::INT AS days_left,
       object_id IN (SELECT object_id FROM unended_inactive_periods) AS is_inactive
FROM last_plans JOIN registry_objects USING (object_id)
WHERE valid_to::DATE BETWEEN DATE '2024-06-15' AND DATE '2024-07-15'
