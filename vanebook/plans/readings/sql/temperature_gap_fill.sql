-- uses: usable_temperatures
WITH filled AS (
    SELECT g.station_id, g.observed_at,
           CASE WHEN b.observed_at >= g.observed_at - INTERVAL 24 HOUR
                 AND a.observed_at <= g.observed_at + INTERVAL 24 HOUR
                THEN round(b.temperature + (a.temperature - b.temperature)
                    * (epoch_us(g.observed_at) - epoch_us(b.observed_at))
                    / (epoch_us(a.observed_at) - epoch_us(b.observed_at)), 6) END AS temperature
    FROM (SELECT * FROM reading_history ANTI JOIN usable_temperatures USING (station_id, observed_at)) g
    ASOF LEFT JOIN usable_temperatures b ON b.station_id = g.station_id AND g.observed_at > b.observed_at
    ASOF LEFT JOIN usable_temperatures a ON a.station_id = g.station_id AND g.observed_at < a.observed_at
)
SELECT *, 'measured' AS fill_kind FROM usable_temperatures
UNION ALL
SELECT *, if(temperature IS NULL, 'unfilled', 'interpolated') FROM filled
