-- uses: attach_parent
WITH paged AS (
    SELECT object_id, child_table, child_id,
           row_number() OVER (PARTITION BY object_id, child_table ORDER BY valid_from, child_id) AS place
    FROM attach_parent
)
SELECT object_id, coalesce((place + 999) // 1000, 1)::INT AS page_no, object_number,
       (count(*) FILTER (child_table = 'object_statuses'))::INT AS n_statuses,
       (count(*) FILTER (child_table = 'object_plans'))::INT AS n_plans,
       coalesce(string_agg(child_id::TEXT, ',' ORDER BY place) FILTER (child_table = 'object_statuses'), '')
           AS status_ids,
       coalesce(string_agg(child_id::TEXT, ',' ORDER BY place) FILTER (child_table = 'object_plans'), '') AS plan_ids
FROM registry_objects LEFT JOIN paged USING (object_id)
GROUP BY object_id, page_no, object_number
