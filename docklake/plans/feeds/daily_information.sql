-- uses: conform_schema, dated_information
SELECT system_key, date, min(snapshot_ts) AS snapshot_ts,
       arg_min(station_rows, snapshot_ts) AS station_rows, count(*) - 1 AS skipped
FROM conform_schema
JOIN documents USING (system_key, snapshot_ts, feed_name)
ANTI JOIN dated_information USING (system_key, date)
WHERE feed_name = 'station_information' AND verdict = 'valid'
GROUP BY ALL
