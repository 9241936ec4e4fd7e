-- Each station's greatest usable bike count per snapshot, with the change since a reading at most two hours before.
WITH counts AS (
    SELECT system_key, station_id, snapshot_ts, max(num_bikes_available) AS bikes
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available BETWEEN 0 AND 254
    GROUP BY ALL
)
SELECT *, timezone('UTC', snapshot_ts)::DATE AS date,
       timezone('UTC', date_trunc('hour', timezone('UTC', snapshot_ts))) AS hour_ts,
       lag(snapshot_ts) OVER station AS previous_ts, lead(bikes) OVER station AS next_bikes,
       CASE WHEN epoch_us(snapshot_ts) - epoch_us(previous_ts) <= 7200e6
            THEN bikes - lag(bikes) OVER station END AS change
FROM counts
WINDOW station AS (PARTITION BY system_key, station_id ORDER BY snapshot_ts)
