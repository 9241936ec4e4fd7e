-- uses: readings, dated_information
SELECT CASE grouping(system_key, region_id, date) WHEN 0 THEN 'day' WHEN 1 THEN 'region' WHEN 3 THEN 'system'
            ELSE 'all' END AS level,
       system_key, region_id, date, count(*) AS readings, count(DISTINCT (system_key, station_id)) AS stations,
       avg(bikes) AS mean_bikes, avg((bikes = 0)::INT) AS empty_share
FROM readings
LEFT JOIN (SELECT system_key, station_id, date, max(region_id) AS region_id FROM dated_information GROUP BY ALL)
    USING (system_key, station_id, date)
GROUP BY ROLLUP (system_key, region_id, date)
HAVING count(*) > 0
