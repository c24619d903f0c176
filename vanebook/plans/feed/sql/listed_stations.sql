-- uses: roster_source
SELECT DISTINCT run_date, station_id FROM roster_source
