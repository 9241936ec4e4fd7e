WITH listings AS (
    SELECT *, row_number() OVER system AS listing, lead(snapshot_ts) OVER system AS next_ts
    FROM (SELECT DISTINCT system_key, snapshot_ts FROM station_information)
    WINDOW system AS (PARTITION BY system_key ORDER BY snapshot_ts)
),
entries AS (
    FROM station_information JOIN listings USING (system_key, snapshot_ts)
    WHERE station_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY system_key, station_id, snapshot_ts
        ORDER BY name DESC, lat DESC, lon DESC, capacity DESC, region_id DESC, station_type DESC
    )
),
versions AS (
    SELECT * EXCLUDE (snapshot_ts, listing, next_ts), min(snapshot_ts) AS valid_from,
           arg_max_null(next_ts, snapshot_ts) AS valid_to
    FROM (
        SELECT *, listing - row_number() OVER (
            PARTITION BY system_key, station_id, name, lat, lon, capacity, region_id, station_type ORDER BY listing
        ) AS stretch
        FROM entries
    )
    GROUP BY ALL
)
SELECT system_key, station_id, (row_number() OVER station)::INT AS version, valid_from, valid_to,
       CASE WHEN lead(valid_from) OVER station = valid_to THEN 'changed'
            WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by,
       name, lat, lon, capacity, region_id, station_type
FROM versions
WINDOW station AS (PARTITION BY system_key, station_id ORDER BY valid_from)
