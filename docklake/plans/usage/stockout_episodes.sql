WITH counts AS (
    SELECT system_key, station_id, kind, snapshot_ts, max(stock) AS stock
    FROM (
        SELECT *, unnest(['empty', 'full']) AS kind, unnest([num_bikes_available, num_docks_available]) AS stock
        FROM station_status
    )
    WHERE station_id IS NOT NULL AND stock >= 0
    GROUP BY ALL
),
linked AS (
    SELECT *, lead(snapshot_ts) OVER series AS next_ts,
           lag(stock) OVER series = 0
               AND epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER series) <= 7200e6 AS continues
    FROM counts
    WINDOW series AS (PARTITION BY system_key, station_id, kind ORDER BY snapshot_ts)
),
zeros AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY system_key, station_id, kind ORDER BY snapshot_ts) AS episode
    FROM linked
    WHERE stock = 0
)
SELECT system_key, station_id, kind, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, count(*) AS snapshots,
       arg_max_null(CASE WHEN epoch_us(next_ts) - epoch_us(snapshot_ts) <= 7200e6 THEN next_ts END, snapshot_ts)
           AS recovered_ts
FROM zeros
GROUP BY system_key, station_id, kind, episode
