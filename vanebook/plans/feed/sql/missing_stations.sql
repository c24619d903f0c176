-- uses: listed_stations, bulk_source, sound_dates
SELECT run_date, station_id FROM listed_stations JOIN sound_dates USING (run_date) WHERE has_bulk
EXCEPT
SELECT run_date, station_id FROM bulk_source
