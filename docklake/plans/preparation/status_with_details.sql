-- uses: stamped_status, dated_information
WITH known AS (
    SELECT s.*, i.snapshot_ts AS info_ts, name, lat, lon, capacity, region_id, station_type
    FROM (SELECT DISTINCT system_key, station_id, date FROM stamped_status) AS s
    JOIN dated_information AS i ON i.system_key = s.system_key AND i.station_id = s.station_id AND i.date <= s.date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY s.system_key, s.station_id, s.date
        ORDER BY info_ts DESC, name DESC, lat DESC, lon DESC, capacity DESC, region_id DESC, station_type DESC
    )
)
SELECT system_key, station_id, snapshot_ts, num_bikes_available, num_docks_available, info_ts, name, lat, lon,
       capacity, region_id, station_type, CASE WHEN capacity > 0 THEN num_bikes_available / capacity END AS fill_ratio
FROM stamped_status LEFT JOIN known USING (system_key, station_id, date)
