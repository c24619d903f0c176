-- uses: typed_imports, stored_keys
SELECT model, record_id, true AS is_stored FROM stored_keys
UNION ALL
SELECT model, record_id, false FROM typed_imports WHERE model IN ('object', 'status', 'plan', 'code')
