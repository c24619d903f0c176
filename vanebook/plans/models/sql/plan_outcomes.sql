SELECT plan_id, valid_to::DATE AS last_day,
       NOT EXISTS (
           SELECT 1 FROM object_plans o
           WHERE o.object_id = p.object_id
             AND p.valid_to::DATE + 30 BETWEEN o.valid_from::DATE AND coalesce(o.valid_to::DATE, 'infinity')) AS lapsed
FROM object_plans p
WHERE valid_to::DATE BETWEEN valid_from::DATE AND DATE '2024-05-15'
