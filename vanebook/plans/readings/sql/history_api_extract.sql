-- uses: payload_measures, checked_responses
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, requested_id ORDER BY response_id) AS try_no
    FROM checked_responses
    WHERE endpoint = 'station' AND run_date - 1 BETWEEN DATE '2024-01-15' AND DATE '2024-01-28'
      AND requested_id IN (SELECT station_id FROM station_state)
), answers AS (
    SELECT run_date - 1 AS day, requested_id, unnest(arg_min(items[1], try_no))
    FROM tries
    WHERE verdict = 'sound' AND try_no <= 6
    GROUP BY run_date, requested_id
), source AS (
    SELECT station_id, last_updated AS observed_at, temperature, humidity, wind_speed, precipitation,
           'https://feed.example/station?station_id=' || requested_id || '&date=' || day AS url
    FROM answers JOIN payload_measures USING (data)
    WHERE last_updated::DATE = day
    QUALIFY row_number() OVER (PARTITION BY station_id, last_updated ORDER BY requested_id DESC) = 1
)
SELECT source.* EXCLUDE (url), remark, url FROM source LEFT JOIN reading_history USING (station_id, observed_at)
UNION ALL
SELECT *, NULL FROM reading_history ANTI JOIN source USING (station_id, observed_at)
