-- uses: stamped_status, dated_information
SELECT DISTINCT system_key, station_id, s.snapshot_ts, num_bikes_available, capacity
FROM stamped_status AS s JOIN dated_information USING (system_key, station_id, date)
WHERE num_bikes_available > capacity
