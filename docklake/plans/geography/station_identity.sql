-- uses: nearby
WITH RECURSIVE lives AS (
    SELECT system_key, station_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
    FROM station_information SEMI JOIN placed USING (system_key, station_id)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT n.system_key, n.station_id, neighbor_id
    FROM nearby AS n
    JOIN lives AS a USING (system_key, station_id)
    JOIN lives AS b ON b.system_key = neighbor_system AND b.station_id = neighbor_id
    WHERE distance_m <= 50 AND n.system_key = neighbor_system
      AND (epoch_us(b.first_seen) - epoch_us(a.last_seen) BETWEEN 1 AND 72 * 3600e6
           OR epoch_us(a.first_seen) - epoch_us(b.last_seen) BETWEEN 1 AND 72 * 3600e6)
),
reached AS (
    SELECT system_key, station_id, station_id AS member, first_seen AS since FROM lives
    UNION
    SELECT system_key, neighbor_id, member, since FROM reached JOIN links USING (system_key, station_id)
)
SELECT system_key, station_id, first_seen, last_seen, first(member ORDER BY since, member) AS lasting_id,
       count(*) AS id_count
FROM lives JOIN reached USING (system_key, station_id)
GROUP BY ALL
