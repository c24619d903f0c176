SELECT station_id, round(avg(temperature), 6) AS mean_temperature, round(avg(humidity), 6) AS mean_humidity,
       round(avg(wind_speed), 6) AS mean_wind
FROM reading_history
WHERE temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100 AND wind_speed BETWEEN 0 AND 120
GROUP BY station_id
