WITH RECURSIVE states AS (
    SELECT object_id, moment, status_code
    FROM object_statuses
    JOIN generate_series(TIMESTAMP '2023-06-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) m(moment)
        ON valid_from <= moment
    QUALIFY row_number() OVER (PARTITION BY object_id, moment ORDER BY valid_from DESC, status_id DESC) = 1
), chances AS (
    SELECT a.status_code, b.status_code AS to_code, count(*) / sum(count(*)) OVER (PARTITION BY a.status_code) AS chance
    FROM states a JOIN states b ON b.object_id = a.object_id AND b.moment = a.moment + INTERVAL 1 MONTH
    GROUP BY a.status_code, b.status_code
), forecast AS (
    SELECT 0 AS months_ahead, status_code, count(*)::DOUBLE AS expected_objects
    FROM states
    WHERE moment = TIMESTAMP '2024-06-01'
    GROUP BY status_code
    UNION ALL
    SELECT months_ahead + 1, coalesce(to_code, status_code), sum(expected_objects * coalesce(chance, 1))
    FROM forecast LEFT JOIN chances USING (status_code)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT months_ahead::INT AS months_ahead, status_code, coalesce(expected_objects, 0) AS expected_objects
FROM (SELECT status_code, unnest(range(13)) AS months_ahead FROM (SELECT DISTINCT status_code FROM states))
LEFT JOIN forecast USING (months_ahead, status_code)
