-- uses: typed_stations
SELECT system_key, snapshot_ts, position, num_bikes_available, num_bikes_disabled, num_docks_available,
       num_docks_disabled, last_reported
FROM typed_stations
WHERE feed_name = 'station_status'
