WITH observations AS (
    SELECT system_key, station_id, snapshot_ts, floor(epoch(snapshot_ts))::BIGINT AS start,
           bool_or(num_bikes_available > 0 AND is_installed IS NOT FALSE AND is_renting IS NOT FALSE) AS rentable,
           bool_or(num_docks_available > 0 AND is_installed IS NOT FALSE AND is_returning IS NOT FALSE) AS returnable
    FROM station_status
    WHERE station_id IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT *, least(lead(start, 1, start) OVER station, start + 7200) AS stop
    FROM observations
    WINDOW station AS (PARTITION BY system_key, station_id ORDER BY snapshot_ts)
),
pieces AS (
    SELECT *, least(stop, (day + 1) * 86400) - greatest(start, day * 86400) AS seconds
    FROM (SELECT *, floor(start / 86400)::BIGINT + unnest([0, 1]) AS day FROM spans)
)
SELECT system_key, station_id, DATE '1970-01-01' + day::INT AS date, sum(seconds)::BIGINT AS covered_seconds,
       sum(if(rentable, seconds, 0))::BIGINT AS rentable_seconds,
       sum(if(returnable, seconds, 0))::BIGINT AS returnable_seconds
FROM pieces
WHERE seconds > 0
GROUP BY ALL
