WITH counted AS (
    SELECT object_id, valid_from, count(*) OVER (PARTITION BY object_id) AS n_statuses,
           count(*) OVER (
               PARTITION BY object_id ORDER BY epoch_us(valid_from)
               RANGE BETWEEN CURRENT ROW AND 30 * 86400000000 - 1 FOLLOWING) AS n_changes
    FROM object_statuses
), peaks AS (
    SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY n_changes DESC, valid_from) = 1
)
SELECT row_number() OVER (ORDER BY n_changes DESC, object_number)::INT AS rank_no, object_number,
       n_changes AS peak_changes, valid_from AS peak_from, n_statuses
FROM peaks JOIN registry_objects USING (object_id)
QUALIFY rank_no <= 100
