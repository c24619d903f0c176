SELECT * FROM object_plans QUALIFY rank() OVER (PARTITION BY object_id ORDER BY valid_from DESC) = 1
