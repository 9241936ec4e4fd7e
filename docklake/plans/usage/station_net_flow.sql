-- uses: readings
SELECT system_key, station_id, date, count(*) AS steps, sum(greatest(change, 0))::BIGINT AS inflow,
       sum(greatest(-change, 0))::BIGINT AS outflow, sum(change)::BIGINT AS net_flow
FROM readings
WHERE change IS NOT NULL
GROUP BY ALL
