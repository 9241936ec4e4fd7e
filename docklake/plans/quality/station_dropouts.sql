WITH sightings AS (
    SELECT DISTINCT system_key, station_id, snapshot_ts, snapshot_ts AS seen_ts FROM station_status
),
roll_call AS (
    SELECT system_key, station_id, seen_ts,
           max(seen_ts) OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts) AS last_seen,
           min(seen_ts) OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts DESC) AS back_ts
    FROM (SELECT DISTINCT system_key, snapshot_ts FROM sightings)
    JOIN (SELECT DISTINCT system_key, station_id FROM sightings) USING (system_key)
    LEFT JOIN sightings USING (system_key, station_id, snapshot_ts)
)
SELECT system_key, station_id, last_seen, back_ts, count(*) AS missed_snapshots
FROM roll_call
WHERE seen_ts IS NULL AND last_seen IS NOT NULL
GROUP BY ALL
