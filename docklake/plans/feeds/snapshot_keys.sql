-- uses: typed_values
SELECT system_key, snapshot_ts, date, as_integer AS feed_last_updated,
       coalesce(nullif(as_integer, 0), floor(epoch(snapshot_ts))::BIGINT) AS feed_stamp,
       coalesce(as_integer, 0) = 0 AS fell_back
FROM documents LEFT JOIN typed_values ON value = last_updated
WHERE feed_name = 'station_status' AND state = 'readable'
