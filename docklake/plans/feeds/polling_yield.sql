-- uses: snapshot_keys
SELECT system_key, date, count(*) AS polls, count(feed_stamp) AS readable_polls, count(DISTINCT feed_stamp) AS ticks,
       min(as_integer) FILTER (as_integer > 0) AS ttl, ticks / nullif(readable_polls, 0) AS fresh_share,
       ticks / (date_diff('second', min(snapshot_ts), max(snapshot_ts)) // ttl + 1) AS sampled_share
FROM documents
LEFT JOIN snapshot_keys USING (system_key, snapshot_ts, date)
LEFT JOIN typed_values ON value = raw_ttl
WHERE feed_name = 'station_status'
GROUP BY system_key, date
