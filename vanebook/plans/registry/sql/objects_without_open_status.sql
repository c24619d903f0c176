SELECT * FROM registry_objects WHERE object_id NOT IN (SELECT object_id FROM object_statuses WHERE valid_to IS NULL)
