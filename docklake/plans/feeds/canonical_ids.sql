-- uses: typed_stations
SELECT system_key, snapshot_ts, feed_name, position, station_id,
       CASE WHEN feed_name = 'station_information' THEN region_id END AS region_id
FROM typed_stations
