WITH contents AS (
    SELECT 'station_status' AS table_name, system_key, snapshot_ts, station_id, num_bikes_available AS amount
    FROM station_status
    UNION ALL SELECT 'station_information', system_key, snapshot_ts, station_id, capacity FROM station_information
)
SELECT table_name, system_key AS system, timezone('UTC', snapshot_ts)::DATE AS date, count(*) AS row_count,
       count(*) - count(station_id) AS null_ids, count(DISTINCT snapshot_ts) AS snapshots,
       max(snapshot_ts) AS last_ts, sum(amount)::BIGINT AS total
FROM contents
GROUP BY ALL
