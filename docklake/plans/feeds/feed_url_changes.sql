-- uses: resolve_feed_urls
SELECT system_key, name AS feed_name, snapshot_ts, url, lag(snapshot_ts) OVER feed AS previous_ts,
       lag(url) OVER feed AS previous_url
FROM resolve_feed_urls
WHERE name IS NOT NULL AND url IS NOT NULL
WINDOW feed AS (PARTITION BY system_key, name ORDER BY snapshot_ts)
QUALIFY url <> previous_url
