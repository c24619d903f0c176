WITH lengths AS (
    SELECT status_code, coalesce(valid_to < TIMESTAMP '2024-06-15', false) AS has_ended,
           (if(has_ended, valid_to::DATE, DATE '2024-06-15') - valid_from::DATE)::INT AS length_days, count(*) AS n
    FROM object_statuses
    WHERE valid_from < TIMESTAMP '2024-06-15' AND coalesce(valid_to >= valid_from, true)
    GROUP BY ALL
), ends AS (
    SELECT status_code, length_days,
           (SELECT sum(n) FROM lengths WHERE status_code = e.status_code AND length_days >= e.length_days)::BIGINT
               AS n_at_risk,
           n AS n_ended
    FROM lengths e
    WHERE has_ended
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY status_code ORDER BY length_days) AS survival FROM ends
