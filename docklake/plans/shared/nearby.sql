-- uses: placed
-- Each station with every other one within 2,000 metres, which is less than 0.02 degrees of latitude.
SELECT a.system_key, a.station_id, b.system_key AS neighbor_system, b.station_id AS neighbor_id,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
       ))) AS distance_m
FROM placed AS a JOIN placed AS b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
WHERE (a.system_key <> b.system_key OR a.station_id <> b.station_id) AND distance_m <= 2000
