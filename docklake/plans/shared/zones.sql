-- DuckDB also knows some abbreviations and SystemV zones, which are no IANA names.
SELECT system_key, timezone AS zone
FROM feed_systems
WHERE timezone IN (SELECT name FROM pg_timezone_names()) AND timezone NOT LIKE 'SystemV/%'
  AND (length(timezone) <> 3
       OR timezone IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
