SELECT * FROM object_plans WHERE coalesce(valid_to::DATE >= DATE '2024-06-15', true)
