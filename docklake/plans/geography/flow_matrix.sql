-- uses: station_net_flow, nearby
WITH RECURSIVE totals AS (
    SELECT system_key, station_id, sum(outflow) AS outflow, sum(inflow) AS inflow FROM station_net_flow GROUP BY ALL
),
fitted AS (
    SELECT 0 AS step, n.system_key, n.station_id AS origin_id, neighbor_id AS destination_id, distance_m,
           o.outflow, d.inflow, exp(-distance_m / 1000) AS trips
    FROM nearby AS n
    JOIN totals AS o USING (system_key, station_id)
    JOIN totals AS d ON d.system_key = neighbor_system AND d.station_id = neighbor_id
    WHERE n.system_key = neighbor_system AND o.outflow > 0 AND d.inflow > 0
    UNION ALL
    SELECT step + 1, system_key, origin_id, destination_id, distance_m, outflow, inflow,
           trips * if(step % 2 = 0, outflow / sum(trips) OVER (PARTITION BY system_key, origin_id),
                      inflow / sum(trips) OVER (PARTITION BY system_key, destination_id))
    FROM fitted
    WHERE step < 40
)
SELECT system_key, origin_id, destination_id, distance_m, trips FROM fitted WHERE step = 40
