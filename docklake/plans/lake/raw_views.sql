-- uses: stamped_status, dated_information
WITH s AS (
    SELECT system_key, date, count(*) AS n, list_distinct(list(station_id)) AS ids FROM stamped_status GROUP BY ALL
),
i AS (
    SELECT system_key, date, count(*) AS n, list_distinct(list(station_id)) AS ids FROM dated_information GROUP BY ALL
)
SELECT system_key AS system, date, coalesce(s.n, 0) AS status_rows, coalesce(i.n, 0) AS info_rows,
       coalesce(len(s.ids), 0) AS status_stations, coalesce(len(i.ids), 0) AS info_stations,
       coalesce(len(list_intersect(s.ids, i.ids)), 0) AS shared_stations
FROM s FULL JOIN i USING (system_key, date)
