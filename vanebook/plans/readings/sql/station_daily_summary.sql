-- uses: stream_history_merge
SELECT station_id, observed_at::DATE AS obs_day, count(*) AS n_readings,
       min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS min_temperature,
       max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS max_temperature,
       round(avg(temperature) FILTER (temperature BETWEEN -90 AND 60), 6) AS mean_temperature,
       max(wind_speed) FILTER (isfinite(wind_speed) AND wind_speed >= 0) AS max_wind,
       sum(precipitation) FILTER (isfinite(precipitation) AND precipitation >= 0) AS total_precipitation
FROM stream_history_merge
GROUP BY station_id, obs_day
