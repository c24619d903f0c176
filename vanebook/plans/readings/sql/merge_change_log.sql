-- uses: final_deliveries
SELECT * FROM (
    SELECT s.station_id, s.observed_at, if(h.station_id IS NULL, 'insert', 'update') AS change_kind,
           CASE WHEN change_kind = 'update' THEN concat_ws(',',
               if(s.temperature IS DISTINCT FROM h.temperature, 'temperature', NULL),
               if(s.humidity IS DISTINCT FROM h.humidity, 'humidity', NULL),
               if(s.wind_speed IS DISTINCT FROM h.wind_speed, 'wind_speed', NULL),
               if(s.precipitation IS DISTINCT FROM h.precipitation, 'precipitation', NULL),
               if(s.remark IS DISTINCT FROM h.remark, 'remark', NULL)) END AS changed_columns,
           h.temperature AS old_temperature, s.temperature AS new_temperature, delivery_id
    FROM final_deliveries s
    LEFT JOIN reading_history h ON h.station_id = s.station_id AND h.observed_at = s.observed_at)
WHERE changed_columns IS DISTINCT FROM ''
