-- uses: nearby
SELECT system_key, station_id,
       (row_number() OVER (
           PARTITION BY system_key, station_id ORDER BY round(distance_m), neighbor_system, neighbor_id
       ))::INT AS neighbor_rank,
       neighbor_system, neighbor_id, distance_m
FROM nearby
WHERE distance_m <= 1000
QUALIFY neighbor_rank <= 3
