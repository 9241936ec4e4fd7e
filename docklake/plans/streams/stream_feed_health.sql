-- uses: documents
SELECT system_key, feed_name, timezone('UTC', date_trunc('hour', timezone('UTC', snapshot_ts))) AS hour_ts,
       count(*) AS documents, count(*) FILTER (state <> 'readable') AS unreadable, count(fetch_error) AS fetch_failures
FROM documents
GROUP BY ALL
