-- uses: valid_status_documents
SELECT system_key, snapshot_ts, feed_last_updated, station_id, num_bikes_available, num_ebikes_available,
       num_bikes_disabled, num_docks_available, num_docks_disabled, is_installed, is_renting, is_returning,
       last_reported
FROM typed_stations JOIN valid_status_documents USING (system_key, snapshot_ts, feed_name)
