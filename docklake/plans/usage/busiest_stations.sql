-- uses: station_net_flow
WITH ranked AS (
    SELECT system_key, date,
           (row_number() OVER (PARTITION BY system_key, date ORDER BY inflow + outflow DESC, station_id))::INT
               AS day_rank,
           station_id, inflow + outflow AS turnover,
           turnover / sum(turnover) OVER (PARTITION BY system_key, date) AS turnover_share
    FROM station_net_flow
    WHERE inflow + outflow > 0
)
FROM ranked
LEFT JOIN (SELECT system_key, station_id, date + 1 AS date, day_rank AS previous_rank FROM ranked)
    USING (system_key, station_id, date)
WHERE day_rank <= 5
