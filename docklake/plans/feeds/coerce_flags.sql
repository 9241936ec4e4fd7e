-- uses: typed_stations
SELECT system_key, snapshot_ts, position, is_installed, is_renting, is_returning
FROM typed_stations
WHERE feed_name = 'station_status'
