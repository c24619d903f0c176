-- uses: unexpired_plans
SELECT object_number FROM registry_objects WHERE object_id NOT IN (SELECT object_id FROM unexpired_plans)
