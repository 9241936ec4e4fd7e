-- uses: typed_stations
SELECT system_key, snapshot_ts, position, num_ebikes_available,
       CASE WHEN has_ebike_field THEN 'field' WHEN electric IS NOT NULL THEN 'types' ELSE 'none' END AS source
FROM typed_stations
WHERE feed_name = 'station_status'
