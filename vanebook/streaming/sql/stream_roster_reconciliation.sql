-- uses: roster_source, bulk_source
SELECT run_date, station_id, 'missing' AS mismatch, count(*) AS n_mentions
FROM roster_source ANTI JOIN bulk_source USING (run_date, station_id)
GROUP BY run_date, station_id
UNION ALL
SELECT run_date, station_id, 'unlisted', count(*)
FROM bulk_source ANTI JOIN roster_source USING (run_date, station_id)
GROUP BY run_date, station_id
