WITH marked AS (
    SELECT *, coalesce(valid_from > max(coalesce(valid_to, 'infinity')) OVER earlier, true) AS opens
    FROM object_statuses
    WHERE status_code = 2 AND coalesce(valid_to > valid_from, true)
    WINDOW earlier AS (
        PARTITION BY object_id ORDER BY valid_from, status_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY object_id ORDER BY valid_from, status_id) AS spell_no FROM marked
)
SELECT object_number, min(valid_from) AS spell_from, if(bool_or(valid_to IS NULL), NULL, max(valid_to)) AS spell_to,
       count(*) AS n_periods
FROM numbered JOIN registry_objects USING (object_id)
GROUP BY object_id, object_number, spell_no
