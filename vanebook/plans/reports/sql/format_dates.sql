WITH cells AS (
    SELECT import_id, received_at, name, cell, trim(cell, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND bare NOT LIKE '0000%' THEN TRY_CAST(bare[:10] AS DATE)::TEXT END AS day,
           if(bool_and(day IS NOT NULL OR coalesce(bare, '') = '') OVER (PARTITION BY name), day, cell) AS shown
    FROM registry_imports UNPIVOT INCLUDE NULLS (cell FOR name IN (model, record_id, valid_from, valid_to, sent_at))
)
SELECT import_id, max(shown) FILTER (name = 'model') AS model, max(shown) FILTER (name = 'record_id') AS record_id,
       max(shown) FILTER (name = 'valid_from') AS valid_from, max(shown) FILTER (name = 'valid_to') AS valid_to,
       max(shown) FILTER (name = 'sent_at') AS sent_at, strftime(max(received_at), '%Y-%m-%d') AS received_at
FROM cells
GROUP BY import_id
