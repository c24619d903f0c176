-- uses: last_records
WITH opened AS (
    SELECT * FROM last_records
    WINDOW w AS (PARTITION BY station_id ORDER BY run_date)
    QUALIFY row_number() OVER w = 1
         OR data IS DISTINCT FROM lag(data) OVER w OR last_updated IS DISTINCT FROM lag(last_updated) OVER w
)
SELECT station_id, (row_number() OVER v)::INT AS version_no, data, last_updated, run_date AS from_run,
       lead(run_date) OVER v AS to_run
FROM opened
WINDOW v AS (PARTITION BY station_id ORDER BY run_date)
