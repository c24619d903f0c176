SELECT * FROM station_readings WHERE observed_at::DATE BETWEEN DATE '2024-01-13' AND DATE '2024-01-17'
