-- uses: ingested_status, normalize_information
WITH contents AS (
    SELECT 'station_status' AS table_name, system_key, snapshot_ts, num_bikes_available AS amount FROM ingested_status
    UNION ALL
    SELECT 'station_information', system_key, snapshot_ts, capacity
    FROM normalize_information
    SEMI JOIN (FROM run_outcomes WHERE loading = 'at_once' AND enabled AND info_stored) USING (system_key, snapshot_ts)
)
SELECT table_name, system_key AS system, snapshot_ts, timezone('UTC', snapshot_ts)::DATE AS date,
       count(*) AS station_rows, sum(amount)::BIGINT AS total
FROM contents
GROUP BY ALL
