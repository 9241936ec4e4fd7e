-- Distinct landed documents with their state. DuckDB accepts trailing commas, NaN and Infinity, so the text
-- outside strings is searched for those.
WITH checked AS (
    SELECT system_key, snapshot_ts, feed_name, body, fetch_error,
           timezone('UTC', snapshot_ts)::DATE AS date,
           CASE
               WHEN fetch_error IS NOT NULL THEN 'fetch_failed'
               WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
               WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                   THEN 'bad_json'
               WHEN NOT regexp_matches(body, '^\s*\{') THEN 'not_object'
               ELSE 'readable'
           END AS state
    FROM (SELECT DISTINCT system_key, snapshot_ts, feed_name, body, fetch_error FROM payloads)
)
-- Members are looked up from the end, because the last of a repeated key counts.
SELECT *,
       CASE WHEN state = 'readable' THEN body END::JSON AS root,
       list_reverse(root -> '$.*')[list_position(list_reverse(json_keys(root)), 'last_updated')] AS last_updated,
       list_reverse(root -> '$.*')[list_position(list_reverse(json_keys(root)), 'ttl')] AS raw_ttl,
       list_reverse(root -> '$.*')[list_position(list_reverse(json_keys(root)), 'data')] AS data,
       list_reverse(data -> '$.*')[list_position(list_reverse(json_keys(data)), 'stations')] AS stations
FROM checked
