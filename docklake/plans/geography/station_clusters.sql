-- uses: nearby
WITH RECURSIVE links AS MATERIALIZED (FROM nearby WHERE distance_m <= 500),
reached AS (
    SELECT system_key, station_id, system_key AS from_system, station_id AS from_station FROM placed
    UNION
    SELECT neighbor_system, neighbor_id, from_system, from_station
    FROM reached JOIN links USING (system_key, station_id)
)
SELECT system_key, station_id, min(from_system) AS cluster_system,
       first(from_station ORDER BY from_system, from_station) AS cluster_station, count(*) AS cluster_size
FROM reached
GROUP BY ALL
