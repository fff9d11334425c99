-- uses: bikes_silver
SELECT bike_id, min(ts) AS inicio_ts, arg_max_null(next_ts, ts) AS fim_ts,
       arg_min_null(prev_station, ts) AS estacao_origem, arg_max_null(next_station, ts) AS estacao_destino,
       (epoch_us(arg_max_null(next_ts, ts)) - epoch_us(min(ts))) / 60000000.0 AS duracao_min,
       count(*) AS leituras
FROM (
    SELECT bike_id, "timestamp" AS ts, lower(status) = 'in_use' AS in_use,
           lag(station_id) OVER w AS prev_station, lead("timestamp") OVER w AS next_ts,
           lead(station_id) OVER w AS next_station,
           sum(CASE WHEN lower(status) = 'in_use' THEN 0 ELSE 1 END)
               OVER (PARTITION BY bike_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS idle_seen
    FROM bikes_silver
    WINDOW w AS (PARTITION BY bike_id ORDER BY "timestamp")
) r
WHERE in_use
GROUP BY bike_id, idle_seen
