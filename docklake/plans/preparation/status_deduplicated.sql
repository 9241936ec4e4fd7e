-- uses: stamped_status
SELECT * EXCLUDE (date), count(*) OVER (PARTITION BY system_key, station_id, feed_stamp) AS copies
FROM stamped_status
WHERE station_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY system_key, station_id, feed_stamp
    ORDER BY snapshot_ts, last_reported DESC, feed_last_updated DESC, num_bikes_available DESC,
             num_ebikes_available DESC, num_bikes_disabled DESC, num_docks_available DESC, num_docks_disabled DESC,
             is_installed DESC, is_renting DESC, is_returning DESC
)
