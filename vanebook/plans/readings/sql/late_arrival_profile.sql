WITH arrivals AS (
    SELECT observed_at::DATE AS obs_day, (min(received_at)::DATE - obs_day)::INT AS lag_days,
           count(DISTINCT delivery_id) > 1 AS is_resent
    FROM station_readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
    GROUP BY station_id, observed_at
)
SELECT obs_day, lag_days, count(*) AS n_readings, count(*) FILTER (is_resent) AS n_resent, max(share) AS complete_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY obs_day ORDER BY lag_days) AS share FROM arrivals)
GROUP BY obs_day, lag_days
