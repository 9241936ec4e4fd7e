SELECT system_key, count(*) AS row_count, count(*) - count(station_id) AS null_ids,
       count(*) FILTER (nth = 2) AS repeated_keys, max(snapshot_ts) AS last_ts, null_ids + repeated_keys = 0 AS passed
FROM (SELECT *, row_number() OVER (PARTITION BY system_key, station_id, feed_last_updated) AS nth FROM station_status)
GROUP BY system_key
