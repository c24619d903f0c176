WITH kept AS (
    SELECT * FROM object_statuses
    WHERE coalesce(valid_to > valid_from, true)
    QUALIFY row_number() OVER (PARTITION BY object_id, valid_from ORDER BY status_id DESC) = 1
), cut AS (
    SELECT object_id, status_code, valid_from,
           least(valid_to, lead(valid_from) OVER (PARTITION BY object_id ORDER BY valid_from)) AS cut_to
    FROM kept
), marked AS (
    SELECT *, NOT coalesce(lag(status_code) OVER w = status_code AND lag(cut_to) OVER w = valid_from, false) AS opens
    FROM cut
    WINDOW w AS (PARTITION BY object_id ORDER BY valid_from)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY object_id ORDER BY valid_from) AS period_no FROM marked
)
SELECT object_id, min(valid_from) AS valid_from, if(bool_or(cut_to IS NULL), NULL, max(cut_to)) AS valid_to,
       status_code, count(*) AS n_rows
FROM numbered
GROUP BY object_id, period_no, status_code
