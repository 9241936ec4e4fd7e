-- uses: documents
SELECT system_key, snapshot_ts, feed_name,
       (generate_subscripts(entries, 1) - 1)::INT AS position, unnest(entries) AS station
FROM (SELECT system_key, snapshot_ts, feed_name, stations -> '$[*]' AS entries FROM documents)
WHERE feed_name IN ('station_status', 'station_information')
