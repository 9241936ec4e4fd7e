-- uses: discovery_feed_list
SELECT system_key, snapshot_ts, name, url
FROM discovery_feed_list
WHERE complete
QUALIFY position = max(position) OVER (PARTITION BY system_key, snapshot_ts, name)
