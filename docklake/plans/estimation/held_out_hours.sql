-- uses: readings
-- The hours that both forecasts are scored on, without the prediction.
WITH stock AS (SELECT system_key, station_id, hour_ts, arg_max(bikes, snapshot_ts) AS bikes FROM readings GROUP BY ALL)
SELECT system_key, station_id, later.hour_ts, earlier.bikes AS bikes_before, later.bikes AS actual
FROM stock AS later
JOIN (SELECT * REPLACE (hour_ts + INTERVAL 3 HOUR AS hour_ts) FROM stock) AS earlier
    USING (system_key, station_id, hour_ts)
WHERE hour_ts >= TIMESTAMPTZ '2026-10-30 03:00:00+00'
