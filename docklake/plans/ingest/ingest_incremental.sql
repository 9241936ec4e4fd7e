-- uses: run_outcomes
WITH loaded AS (FROM run_outcomes WHERE loading = 'onto_history' AND enabled),
contents AS (
    SELECT 'station_status' AS table_name, system_key, date, snapshot_ts, 1 AS old, 0 AS new FROM stamped_status
    UNION ALL SELECT 'station_information', system_key, date, snapshot_ts, 1, 0 FROM dated_information
    UNION ALL SELECT 'station_status', system_key, date, snapshot_ts, 0, status_rows FROM loaded
    UNION ALL SELECT 'station_information', system_key, date, snapshot_ts, 0, info_rows FROM loaded
)
SELECT table_name, system_key AS system, date, sum(old)::BIGINT AS rows_before, sum(new)::BIGINT AS rows_added,
       count(DISTINCT snapshot_ts) AS snapshots
FROM contents
WHERE old + new > 0
GROUP BY ALL
