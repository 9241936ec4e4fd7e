-- uses: snapshot_keys, conform_schema
SELECT *
FROM snapshot_keys JOIN conform_schema USING (system_key, snapshot_ts)
WHERE feed_name = 'station_status' AND verdict = 'valid'
