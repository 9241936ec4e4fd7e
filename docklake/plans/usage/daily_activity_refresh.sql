WITH counts AS (
    SELECT system_key, station_id, snapshot_ts, max(num_bikes_available) AS bikes
    FROM (FROM station_status UNION ALL BY NAME FROM status_legacy)
    WHERE station_id IS NOT NULL AND num_bikes_available BETWEEN 0 AND 254
    GROUP BY ALL
),
steps AS (
    SELECT *, CASE WHEN epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER station) <= 7200e6
                   THEN bikes - lag(bikes) OVER station ELSE 0 END AS change
    FROM counts
    WINDOW station AS (PARTITION BY system_key, station_id ORDER BY snapshot_ts)
)
SELECT system_key, timezone('UTC', snapshot_ts)::DATE AS date, count(DISTINCT station_id) AS stations,
       count(*) AS readings, count(*) FILTER (bikes = 0) AS empty_readings,
       sum(greatest(change, 0))::BIGINT AS inflow, sum(greatest(-change, 0))::BIGINT AS outflow
FROM steps
GROUP BY ALL
