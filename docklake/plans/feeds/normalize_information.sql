-- uses: conform_schema
SELECT system_key, snapshot_ts, station_id, name, lat, lon, capacity, region_id, station_type
FROM typed_stations JOIN conform_schema USING (system_key, snapshot_ts, feed_name)
WHERE feed_name = 'station_information' AND verdict = 'valid'
