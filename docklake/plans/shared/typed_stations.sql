-- uses: typed_values
-- Every station object with the fields of both feeds.
WITH fields AS (
    SELECT system_key, snapshot_ts, feed_name, position,
           max(as_id) FILTER (key = 'station_id') AS station_id,
           max(as_integer) FILTER (key = 'num_bikes_available') AS num_bikes_available,
           max(as_integer) FILTER (key = 'num_ebikes_available') AS ebike_field,
           bool_or(key = 'num_ebikes_available') AS has_ebike_field,
           max(as_integer) FILTER (key = 'num_bikes_disabled') AS num_bikes_disabled,
           max(as_integer) FILTER (key = 'num_docks_available') AS num_docks_available,
           max(as_integer) FILTER (key = 'num_docks_disabled') AS num_docks_disabled,
           max(as_flag) FILTER (key = 'is_installed') AS is_installed,
           max(as_flag) FILTER (key = 'is_renting') AS is_renting,
           max(as_flag) FILTER (key = 'is_returning') AS is_returning,
           max(as_integer) FILTER (key = 'last_reported') AS last_reported,
           max(as_text) FILTER (key = 'name') AS name,
           max(as_double) FILTER (key = 'lat') AS lat,
           max(as_double) FILTER (key = 'lon') AS lon,
           max(as_integer) FILTER (key = 'capacity') AS capacity,
           max(as_id) FILTER (key = 'region_id') AS region_id,
           max(as_text) FILTER (key = 'station_type') AS station_type,
           bool_or(key IN ('name', 'station_type') AND kind NOT IN ('null', 'string')
                   OR key IN ('lat', 'lon') AND kind NOT IN ('null', 'number', 'boolean')) AS mistyped
    FROM station_members JOIN typed_values USING (value)
    GROUP BY ALL
),
types AS (
    SELECT system_key, snapshot_ts, feed_name, position,
           sum(coalesce(as_integer, 0)) FILTER (
               json_type(type_id) = 'VARCHAR' AND regexp_matches(lower(type_id ->> '$'), 'electric|ebike')
           ) AS electric,
           bool_or(NOT is_object) AS has_odd_type
    FROM vehicle_types LEFT JOIN typed_values USING (value)
    GROUP BY ALL
)
SELECT * EXCLUDE (station),
       CASE WHEN has_ebike_field THEN ebike_field ELSE try_cast(electric AS BIGINT) END AS num_ebikes_available
FROM station_entries
LEFT JOIN fields USING (system_key, snapshot_ts, feed_name, position)
LEFT JOIN types USING (system_key, snapshot_ts, feed_name, position)
WHERE json_type(station) = 'OBJECT'
