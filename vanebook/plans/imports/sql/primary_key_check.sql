-- uses: pooled_keys
SELECT model, record_id AS key_value, count(*) FILTER (is_stored) AS n_stored,
       count(*) FILTER (NOT is_stored) AS n_imported
FROM pooled_keys
GROUP BY model, record_id
HAVING count(*) > 1 OR record_id IS NULL
