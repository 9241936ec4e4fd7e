WITH counts AS (
    SELECT system_key, snapshot_ts,
           max(num_bikes_available) FILTER (num_bikes_available BETWEEN 0 AND 254) AS b,
           max(num_ebikes_available) FILTER (num_ebikes_available BETWEEN 0 AND 254) AS e,
           max(num_bikes_disabled) FILTER (num_bikes_disabled BETWEEN 0 AND 254) AS broken,
           max(num_docks_available) FILTER (num_docks_available BETWEEN 0 AND 254) AS docks
    FROM station_status
    WHERE station_id IS NOT NULL
    GROUP BY system_key, snapshot_ts, station_id
),
totals AS (
    SELECT system_key, snapshot_ts, count(*) AS stations, sum(b)::BIGINT AS bikes, sum(e)::BIGINT AS ebikes,
           sum(broken)::BIGINT AS disabled_bikes, sum(docks)::BIGINT AS free_docks,
           sum(e) FILTER (b IS NOT NULL) / nullif(sum(b) FILTER (e IS NOT NULL), 0) AS ebike_share
    FROM counts
    GROUP BY ALL
)
SELECT *, max(bikes) OVER (
    PARTITION BY system_key ORDER BY epoch_us(snapshot_ts) RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW
) - bikes AS bikes_out
FROM totals
