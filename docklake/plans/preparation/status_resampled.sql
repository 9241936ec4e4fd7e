-- uses: readings
WITH grid AS (
    SELECT system_key, station_id,
           to_timestamp(1800 * unnest(generate_series(
               ceil(epoch_us(min(snapshot_ts)) / 1800e6)::BIGINT, floor(epoch_us(max(snapshot_ts)) / 1800e6)::BIGINT
           ))) AS grid_ts
    FROM readings
    GROUP BY system_key, station_id
)
SELECT g.*, snapshot_ts AS reading_ts,
       CASE WHEN epoch_us(grid_ts) - epoch_us(snapshot_ts) <= 7200e6 THEN bikes END AS bikes
FROM grid AS g
ASOF JOIN readings AS r ON r.system_key = g.system_key AND r.station_id = g.station_id AND grid_ts >= snapshot_ts
