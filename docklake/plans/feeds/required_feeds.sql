-- uses: resolve_feed_urls
SELECT system_key, snapshot_ts,
       count(*) FILTER (name = 'station_status') = 0 AS lacks_status,
       count(*) FILTER (name = 'station_information') = 0 AS lacks_information,
       coalesce(string_agg(name, ',' ORDER BY name), '') AS offered
FROM (SELECT DISTINCT system_key, snapshot_ts FROM payloads)
LEFT JOIN resolve_feed_urls USING (system_key, snapshot_ts)
GROUP BY system_key, snapshot_ts
HAVING lacks_status OR lacks_information
