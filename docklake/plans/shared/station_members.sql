-- uses: station_entries
SELECT system_key, snapshot_ts, feed_name, position, key, arg_max(value, place) AS value
FROM (
    SELECT system_key, snapshot_ts, feed_name, position, unnest(json_keys(station)) AS key,
           unnest(station -> '$.*') AS value, generate_subscripts(json_keys(station), 1) AS place
    FROM station_entries
)
GROUP BY ALL
