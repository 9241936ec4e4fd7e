-- uses: typed_values
SELECT system_key, feed_name, key AS field_name, kind AS json_type, count(*) AS entries,
       count(DISTINCT snapshot_ts) AS documents, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
FROM station_members JOIN typed_values USING (value)
GROUP BY ALL
