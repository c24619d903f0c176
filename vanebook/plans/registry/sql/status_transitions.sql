-- uses: status_steps
SELECT status_code AS from_code, next_code AS to_code, count(*) AS n_transitions,
       count(DISTINCT object_id) AS n_objects,
       count(*) / sum(count(*)) OVER (PARTITION BY status_code) AS from_share,
       avg(epoch_us(next_from) - epoch_us(valid_from)) / 86400e6 AS mean_days
FROM status_steps
GROUP BY status_code, next_code
