WITH hourly AS (SELECT *, date_trunc('hour', timezone('UTC', snapshot_ts)) AS hour FROM station_status),
calendar AS (
    SELECT system_key, unnest(generate_series(min(hour), (SELECT max(hour) FROM hourly), INTERVAL 1 HOUR)) AS hour
    FROM hourly
    GROUP BY system_key
)
SELECT system_key, timezone('UTC', hour) AS hour_ts, count(DISTINCT snapshot_ts) AS snapshots,
       count(DISTINCT station_id) AS stations, count(snapshot_ts) AS row_count, snapshots >= 2 AS complete
FROM calendar LEFT JOIN hourly USING (system_key, hour)
GROUP BY system_key, hour
