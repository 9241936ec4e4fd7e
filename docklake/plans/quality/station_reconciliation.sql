-- uses: stamped_status, dated_information
WITH sides AS (
    SELECT system_key, date, station_id, 'status_only' AS side, count(*) AS row_count FROM stamped_status GROUP BY ALL
    UNION ALL SELECT system_key, date, station_id, 'information_only', count(*) FROM dated_information GROUP BY ALL
)
SELECT *, NOT EXISTS (
    FROM sides AS o WHERE o.system_key = s.system_key AND o.date = s.date AND o.side <> s.side
) AS whole_day_missing
FROM sides AS s
WHERE station_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY system_key, date, station_id) = 1
