-- uses: attach_parent
SELECT child_table, child_id, object_id FROM attach_parent WHERE object_number IS NULL
