-- uses: readings
SELECT system_key, hour_ts, count(*) AS readings, count(DISTINCT station_id) AS stations,
       count(*) FILTER (bikes = 0) AS empty_readings, avg(bikes) AS mean_bikes
FROM readings
GROUP BY ALL
