-- The integrity checks, each with the range of observed values that passes.
FROM (VALUES
    ('status_not_empty', 1, 'error', 1, 1e30, 'The status table has at least one row.'),
    ('status_grain_unique', 2, 'error', 0, 0, 'No station has two rows for one tick.'),
    ('station_id_not_null', 3, 'error', 0, 0, 'Every row names its station.'),
    ('raw_freshness', 4, 'warn', -1e30, 120, 'Something was fetched in the last 120 minutes.'),
    ('systems_reporting', 5, 'warn', 1, 1e30, 'Some system has delivered rows.')
) AS rules (name, position, severity, lowest, highest, detail)
