-- uses: typed_stations
WITH faults AS (
    SELECT system_key, snapshot_ts, feed_name, count(*) AS objects,
           bool_or(has_odd_type AND NOT has_ebike_field) AS odd_types,
           bool_or(mistyped AND feed_name = 'station_information'
                   OR list_min(counts) < -2147483648 OR list_max(counts) > 2147483647) AS unfit
    FROM (
        SELECT *, CASE feed_name
                      WHEN 'station_information' THEN [capacity]
                      ELSE [num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available,
                            num_docks_disabled]
                  END AS counts
        FROM typed_stations
    )
    GROUP BY ALL
)
SELECT system_key, snapshot_ts, feed_name,
       CASE
           WHEN json_type(data) <> 'OBJECT' OR json_type(stations) <> 'ARRAY' THEN 'bad_shape'
           WHEN coalesce(objects, 0) < json_array_length(stations) OR odd_types THEN 'bad_shape'
           WHEN unfit THEN 'bad_value'
           ELSE 'valid'
       END AS verdict,
       CASE WHEN verdict = 'valid' THEN coalesce(objects, 0)::INT END AS station_rows
FROM documents LEFT JOIN faults USING (system_key, snapshot_ts, feed_name)
WHERE state = 'readable' AND feed_name IN ('station_status', 'station_information')
