-- uses: feed_lists
WITH entries AS (
    SELECT *,
           list_reverse(entry -> '$.*')[list_position(list_reverse(json_keys(entry)), 'name')] AS raw_name,
           list_reverse(entry -> '$.*')[list_position(list_reverse(json_keys(entry)), 'url')] AS raw_url
    FROM (SELECT *, unnest(feeds) AS entry, (generate_subscripts(feeds, 1) - 1)::INT AS position FROM feed_lists)
)
SELECT system_key, snapshot_ts, position, source,
       CASE WHEN json_type(raw_name) = 'VARCHAR' THEN raw_name ->> '$' END AS name,
       CASE WHEN json_type(raw_url) = 'VARCHAR' THEN raw_url ->> '$' END AS url,
       raw_name IS NOT NULL AND raw_url IS NOT NULL AS complete
FROM entries
