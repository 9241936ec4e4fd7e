SELECT system_key, station_id, lat, lon
FROM station_information
WHERE station_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
QUALIFY row_number() OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts DESC, lat, lon) = 1
