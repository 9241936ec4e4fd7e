-- uses: documents
SELECT system_key, snapshot_ts, feed_name, state, strlen(body) AS body_bytes,
       CASE WHEN json_type(stations) = 'ARRAY' THEN json_array_length(stations)::INT END AS station_entries
FROM documents
