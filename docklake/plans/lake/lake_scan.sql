SELECT *, system_key AS system, timezone('UTC', snapshot_ts)::DATE AS date
FROM station_status
WHERE system_key IN ('velmora', '007') AND date BETWEEN DATE '2026-10-31' AND DATE '2026-11-01'
