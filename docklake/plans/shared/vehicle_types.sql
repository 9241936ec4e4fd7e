-- uses: station_members
SELECT system_key, snapshot_ts, feed_name, position, json_type(entry) = 'OBJECT' AS is_object,
       list_reverse(entry -> '$.*')[list_position(list_reverse(json_keys(entry)), 'vehicle_type_id')] AS type_id,
       list_reverse(entry -> '$.*')[list_position(list_reverse(json_keys(entry)), 'count')] AS value
FROM (
    SELECT * EXCLUDE (value), unnest(value -> '$[*]') AS entry
    FROM station_members
    WHERE key = 'vehicle_types_available' AND feed_name = 'station_status'
)
