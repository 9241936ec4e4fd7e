-- uses: station_members, vehicle_types
-- Every JSON value that occurs, with what each typing rule makes of it.
SELECT value,
       CASE json_type(value)
           WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
       END AS kind,
       (value ->> '$') AS as_text,
       CASE WHEN kind IN ('string', 'null') THEN as_text ELSE array_to_string([
           CASE
               WHEN token LIKE '"%' THEN '''' || (token::JSON ->> '$') || ''''
               WHEN token IN (',', ':') THEN token || ' '
               WHEN regexp_matches(token, '[0-9][.eE]') THEN token::DOUBLE::VARCHAR
               ELSE coalesce(MAP {'true': 'True', 'false': 'False', 'null': 'None'}[token], token)
           END FOR token IN regexp_extract_all(value, '"([^"\\]|\\.)*"|[-+.0-9a-zA-Z]+|\S')
       ], '') END AS as_id,
       regexp_replace(as_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped,
       CASE
           WHEN kind IN ('number', 'string') AND regexp_full_match(stripped, '[+-]?[0-9]+')
               THEN try_cast(stripped AS BIGINT)
           WHEN kind = 'number' THEN try_cast(trunc(try_cast(as_text AS DOUBLE)) AS BIGINT)
       END AS as_integer,
       CASE kind WHEN 'number' THEN try_cast(as_text AS DOUBLE)
                 WHEN 'boolean' THEN (as_text = 'true')::INT END AS as_double,
       CASE WHEN kind = 'string' THEN lower(stripped) IN ('1', 'true', 'yes') ELSE as_double <> 0 END AS as_flag
FROM (
    SELECT value FROM station_members
    UNION SELECT value FROM vehicle_types
    UNION SELECT unnest([last_updated, raw_ttl]) FROM documents
)
WHERE value IS NOT NULL
