SELECT plan_id, DATE '2024-06-15' AS as_of,
       CASE WHEN valid_to::DATE < as_of THEN 'expired' WHEN valid_from::DATE > as_of THEN 'upcoming' ELSE 'running' END
           AS standing,
       (valid_to::DATE - as_of)::INT AS days_left
FROM object_plans
