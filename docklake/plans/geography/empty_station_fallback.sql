-- uses: readings, nearby
WITH candidates AS (
    SELECT n.system_key, n.station_id, snapshot_ts, neighbor_id AS fallback_id, bikes AS fallback_bikes, distance_m
    FROM nearby AS n JOIN readings AS r ON r.system_key = neighbor_system AND r.station_id = neighbor_id
    WHERE n.system_key = neighbor_system AND distance_m <= 500 AND bikes > 0
)
SELECT system_key, station_id, snapshot_ts, fallback_id, fallback_bikes, distance_m,
       coalesce(sum(fallback_bikes) OVER moment, 0)::BIGINT AS bikes_nearby
FROM readings
JOIN placed USING (system_key, station_id)
LEFT JOIN candidates USING (system_key, station_id, snapshot_ts)
WHERE bikes = 0
WINDOW moment AS (PARTITION BY system_key, station_id, snapshot_ts)
QUALIFY row_number() OVER (moment ORDER BY round(distance_m), fallback_id) = 1
