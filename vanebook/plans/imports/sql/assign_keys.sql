-- uses: pooled_keys
SELECT import_id, model,
       TRY_CAST(coalesce(base, 0)::HUGEINT + row_number() OVER (PARTITION BY model ORDER BY import_id) AS BIGINT)
           AS new_id
FROM registry_imports JOIN (SELECT model, max(record_id) AS base FROM pooled_keys GROUP BY model) USING (model)
WHERE coalesce(trim(record_id, ' '), '') = ''
