-- uses: readings, nearby
SELECT n.system_key, n.station_id AS station_a, neighbor_id AS station_b, distance_m, count(*) AS shared_snapshots,
       CASE WHEN min(a.bikes) < max(a.bikes) AND min(b.bikes) < max(b.bikes)
            THEN corr(a.bikes, b.bikes) END AS correlation
FROM nearby AS n
JOIN readings AS a USING (system_key, station_id)
JOIN readings AS b ON b.system_key = neighbor_system AND b.station_id = neighbor_id AND b.snapshot_ts = a.snapshot_ts
WHERE n.system_key = neighbor_system AND n.station_id < neighbor_id AND distance_m <= 500
GROUP BY ALL
