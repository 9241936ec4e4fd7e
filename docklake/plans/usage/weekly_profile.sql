-- uses: readings, zones
SELECT system_key, station_id, isodow(local_ts)::INT AS local_weekday, hour(local_ts)::INT AS local_hour,
       count(*) AS readings, count(DISTINCT local_ts::DATE) AS days, avg(bikes) AS mean_bikes,
       median(bikes)::DOUBLE AS median_bikes, avg((bikes = 0)::INT) AS empty_share
FROM (SELECT *, timezone(zone, snapshot_ts) AS local_ts FROM readings JOIN zones USING (system_key))
GROUP BY ALL
