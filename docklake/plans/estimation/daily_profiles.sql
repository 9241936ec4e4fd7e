-- uses: readings, zones
-- The profiles that usage types are learnt from.
WITH means AS (
    SELECT system_key, station_id, hour(timezone(zone, snapshot_ts)) AS local_hour, avg(bikes) AS mean
    FROM readings JOIN zones USING (system_key)
    GROUP BY ALL
)
SELECT system_key, station_id, peak_bikes, list(mean / peak_bikes ORDER BY local_hour) AS profile
FROM (SELECT *, max(mean) OVER (PARTITION BY system_key, station_id) AS peak_bikes FROM means)
WHERE peak_bikes > 0
GROUP BY ALL
HAVING count(*) = 24
