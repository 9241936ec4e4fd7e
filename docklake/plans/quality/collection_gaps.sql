WITH pairs AS (
    SELECT system_key, snapshot_ts AS gap_start,
           lead(snapshot_ts) OVER (PARTITION BY system_key ORDER BY snapshot_ts) AS gap_end
    FROM (SELECT DISTINCT system_key, snapshot_ts FROM station_status)
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       (gap_seconds + 900) // 1800 - 1 AS missed_polls
FROM pairs
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600e6
