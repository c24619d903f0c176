SELECT delivery_id::TEXT AS delivery_id, station_id::TEXT AS station_id, printf('%.0f', temperature) AS temperature,
       humidity::TEXT AS humidity, printf('%.0f', wind_speed) AS wind_speed,
       printf('%.0f', precipitation) AS precipitation
FROM station_readings
