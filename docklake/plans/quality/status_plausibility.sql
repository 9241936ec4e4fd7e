-- uses: stamped_status, dated_information
SELECT system_key, station_id, snapshot_ts,
       (num_bikes_available < 0 OR num_ebikes_available < 0 OR num_bikes_disabled < 0 OR num_docks_available < 0
        OR num_docks_disabled < 0) IS TRUE AS negative_count,
       (num_ebikes_available > num_bikes_available) IS TRUE AS ebikes_above_bikes,
       (num_bikes_available::BIGINT + num_docks_available > capacity) IS TRUE AS above_capacity,
       (is_renting AND NOT is_installed) IS TRUE AS renting_uninstalled,
       (feed_last_updated > 0 AND last_reported > feed_last_updated) IS TRUE AS reported_ahead
FROM stamped_status
LEFT JOIN (SELECT system_key, station_id, date, max(capacity) AS capacity FROM dated_information GROUP BY ALL)
    USING (system_key, station_id, date)
WHERE negative_count OR ebikes_above_bikes OR above_capacity OR renting_uninstalled OR reported_ahead
