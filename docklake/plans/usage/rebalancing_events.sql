-- uses: readings
SELECT system_key, station_id, snapshot_ts, previous_ts, bikes - change AS bikes_before, bikes AS bikes_after,
       if(change > 0, 'delivery', 'pickup') AS direction, (next_bikes = bikes - change) IS TRUE AS reverted
FROM readings
WHERE abs(change) >= 10
