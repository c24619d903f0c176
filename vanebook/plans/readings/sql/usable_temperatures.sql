SELECT station_id, observed_at, temperature FROM reading_history WHERE temperature BETWEEN -90 AND 60
