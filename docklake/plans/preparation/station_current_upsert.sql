SELECT *, min(snapshot_ts) OVER (PARTITION BY system_key, station_id) AS first_seen
FROM station_status
WHERE station_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY system_key, station_id
    ORDER BY snapshot_ts DESC, last_reported DESC, feed_last_updated DESC, num_bikes_available DESC,
             num_ebikes_available DESC, num_bikes_disabled DESC, num_docks_available DESC, num_docks_disabled DESC,
             is_installed DESC, is_renting DESC, is_returning DESC
)
