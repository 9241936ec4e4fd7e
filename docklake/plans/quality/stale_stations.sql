WITH reports AS (
    SELECT system_key, station_id, snapshot_ts, max(last_reported) AS last_reported
    FROM station_status
    WHERE station_id IS NOT NULL AND last_reported IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts DESC) AS nth_last,
           nth_last - row_number()
               OVER (PARTITION BY system_key, station_id, last_reported ORDER BY snapshot_ts DESC) AS spell
    FROM reports
)
SELECT system_key, station_id, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, last_reported,
       count(*) AS snapshots, min(nth_last) = 1 AS ongoing
FROM numbered
GROUP BY system_key, station_id, last_reported, spell
HAVING epoch_us(last_ts) - epoch_us(first_ts) > 7200e6
