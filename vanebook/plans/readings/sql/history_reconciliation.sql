-- uses: merge_change_log
WITH outcomes AS (
    SELECT observed_at, coalesce(change_kind, 'equal') AS outcome
    FROM final_deliveries LEFT JOIN merge_change_log USING (station_id, observed_at)
    UNION ALL
    SELECT observed_at, 'history' FROM reading_history ANTI JOIN final_deliveries USING (station_id, observed_at)
)
SELECT observed_at::DATE AS obs_day, count(*) FILTER (outcome = 'equal') AS n_equal,
       count(*) FILTER (outcome = 'update') AS n_different, count(*) FILTER (outcome = 'insert') AS n_source_only,
       count(*) FILTER (outcome = 'history') AS n_history_only, n_different > 0 OR n_source_only > 0 AS needs_reload
FROM outcomes
GROUP BY obs_day
