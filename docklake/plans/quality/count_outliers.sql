WITH counts AS (
    SELECT system_key, station_id, snapshot_ts, max(num_bikes_available) AS bikes
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    GROUP BY ALL
),
quartiles AS (
    SELECT system_key, station_id, quantile_cont(bikes::DOUBLE, 0.25) AS q1, quantile_cont(bikes::DOUBLE, 0.75) AS q3
    FROM counts
    GROUP BY ALL
)
FROM counts JOIN quartiles USING (system_key, station_id)
WHERE bikes < q1 - 3 * greatest(q3 - q1, 1) OR bikes > q3 + 3 * greatest(q3 - q1, 1)
