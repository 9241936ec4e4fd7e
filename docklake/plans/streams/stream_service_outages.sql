WITH reports AS (
    SELECT *, lag(snapshot_ts) OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts) AS previous_ts
    FROM (SELECT DISTINCT system_key, station_id, snapshot_ts FROM station_status WHERE NOT is_renting)
    WHERE station_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (epoch_us(snapshot_ts) - epoch_us(previous_ts) > 3600e6)
                  OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts) AS chain
    FROM reports
)
SELECT system_key, station_id, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, count(*) AS reports
FROM numbered
GROUP BY system_key, station_id, chain
