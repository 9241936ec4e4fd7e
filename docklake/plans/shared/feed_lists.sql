-- uses: documents
-- The chosen feed list of each discovery document that has one.
WITH members AS (
    SELECT system_key, snapshot_ts, key, arg_max(value, place) AS value, min(place) AS place
    FROM (
        SELECT system_key, snapshot_ts, unnest(json_keys(data)) AS key, unnest(data -> '$.*') AS value,
               generate_subscripts(json_keys(data), 1) AS place
        FROM documents
        WHERE feed_name = 'discovery'
    )
    GROUP BY ALL
),
candidates AS (
    SELECT *,
           list_reverse(value -> '$.*')[list_position(list_reverse(json_keys(value)), 'feeds')] AS nested,
           CASE
               WHEN key = 'feeds' AND json_type(value) = 'ARRAY' THEN -3
               WHEN key = 'en' AND json_type(value) = 'OBJECT' THEN -2
               WHEN key = 'en-US' AND json_type(value) = 'OBJECT' THEN -1
               WHEN json_type(nested) = 'ARRAY' THEN place
           END AS preference
    FROM members
)
SELECT system_key, snapshot_ts, if(preference = -3, 'flat', key) AS source,
       if(preference = -3, value, nested) -> '$[*]' AS feeds
FROM candidates
QUALIFY preference = min(preference) OVER (PARTITION BY system_key, snapshot_ts)
