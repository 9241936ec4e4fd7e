-- uses: stamped_status
SELECT system_key, station_id, feed_last_updated, count(*) AS row_count, count(DISTINCT snapshot_ts) AS snapshots,
       min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts,
       count(DISTINCT json_array(num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available,
                                 num_docks_disabled, is_installed, is_renting, is_returning, last_reported))
           AS variants,
       CASE WHEN snapshots = 1 THEN 'one_snapshot' WHEN coalesce(feed_last_updated, 0) = 0 THEN 'no_stamp'
            WHEN min(date) <> max(date) THEN 'midnight' ELSE 'refetched' END AS cause
FROM stamped_status
GROUP BY system_key, station_id, feed_last_updated
HAVING count(*) > 1
