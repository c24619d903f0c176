-- uses: usable_temperatures
WITH means AS (
    SELECT station_id, observed_at::DATE AS obs_day, round(avg(temperature), 6) AS mean
    FROM usable_temperatures
    GROUP BY station_id, obs_day
)
SELECT a.station_id, a.obs_day, a.mean AS actual_mean, b.mean AS previous_mean
FROM means a JOIN means b ON b.station_id = a.station_id AND b.obs_day = a.obs_day - 1
