-- uses: valid_status_documents, stamped_status
SELECT system_key, date, feed_stamp, min(snapshot_ts) AS snapshot_ts,
       arg_min(station_rows, snapshot_ts) AS station_rows, count(*) - 1 AS skipped
FROM valid_status_documents ANTI JOIN stamped_status USING (system_key, date, feed_stamp)
GROUP BY ALL
