-- uses: keyed_fetch
WITH runs AS (
    SELECT run_date, count(*) FILTER (verdict <> 'sound') AS n_unsound
    FROM checked_responses
    WHERE endpoint <> 'station'
    GROUP BY run_date
), unlisted AS (
    SELECT run_date, station_id FROM bulk_source EXCEPT SELECT run_date, station_id FROM listed_stations
)
SELECT run_date, n_unsound,
       (SELECT count(*) FROM listed_stations WHERE run_date = r.run_date) AS n_listed,
       (SELECT count(*) FROM bulk_source WHERE run_date = r.run_date) AS n_records,
       (SELECT count(DISTINCT station_id) FROM bulk_source WHERE run_date = r.run_date) AS n_delivered,
       (SELECT count(*) FROM unlisted WHERE run_date = r.run_date) AS n_unlisted,
       (SELECT count(*) FROM keyed_fetch WHERE run_date = r.run_date) AS n_missing,
       (SELECT count(*) FROM keyed_fetch WHERE run_date = r.run_date AND recovered) AS n_recovered,
       (SELECT count(*) FROM keyed_fetch WHERE run_date = r.run_date AND station_id <> requested_id) AS n_misdirected
FROM runs r
