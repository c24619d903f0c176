-- uses: days_of_plans, days_in_status
SELECT p.plan_id, p.object_id, count(d.day) AS plan_days, count(s.day) AS inactive_days
FROM object_plans p
LEFT JOIN days_of_plans d ON d.plan_id = p.plan_id
LEFT JOIN (SELECT * FROM days_in_status WHERE status_code = 2) s ON s.object_id = p.object_id AND s.day = d.day
GROUP BY p.plan_id, p.object_id
