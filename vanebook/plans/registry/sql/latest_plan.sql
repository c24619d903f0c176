SELECT * FROM object_plans QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY valid_from DESC, plan_id DESC) = 1
