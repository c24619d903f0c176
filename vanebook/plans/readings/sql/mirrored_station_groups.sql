WITH RECURSIVE days AS (
    SELECT station_id, list((observed_at, temperature, humidity, wind_speed) ORDER BY observed_at) AS series
    FROM reading_history
    WHERE temperature BETWEEN -90 AND 60 AND humidity IS NOT NULL AND wind_speed IS NOT NULL
    GROUP BY station_id, observed_at::DATE
    HAVING count(*) >= 3
), links AS (
    SELECT DISTINCT a.station_id, b.station_id AS other_id
    FROM days a JOIN days b ON a.series = b.series AND a.station_id <> b.station_id
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.station_id, l.other_id FROM reached r JOIN links l ON l.station_id = r.other_id
)
SELECT station_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY station_id
