-- uses: readings, placed
SELECT floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x, hour_ts, count(*) AS stations,
       sum(stock)::BIGINT AS bikes, count(*) FILTER (stock = 0) AS empty_stations
FROM (SELECT system_key, station_id, hour_ts, arg_max(bikes, snapshot_ts) AS stock FROM readings GROUP BY ALL)
JOIN placed USING (system_key, station_id)
GROUP BY ALL
