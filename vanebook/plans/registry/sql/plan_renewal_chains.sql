WITH RECURSIVE linked AS (
    SELECT plan_id, valid_from::DATE AS first_day,
           (SELECT max(plan_id) FROM object_plans
            WHERE object_id = p.object_id AND valid_to::DATE = p.valid_from::DATE - 1
              AND valid_from::DATE <= valid_to::DATE) AS previous_plan_id
    FROM object_plans p
), chains AS (
    SELECT plan_id, previous_plan_id, plan_id AS root_plan_id, first_day AS chain_from, 0 AS n_renewals
    FROM linked
    WHERE previous_plan_id IS NULL
    UNION ALL
    SELECT l.plan_id, l.previous_plan_id, c.root_plan_id, c.chain_from, c.n_renewals + 1
    FROM linked l JOIN chains c ON l.previous_plan_id = c.plan_id
)
SELECT * FROM chains
