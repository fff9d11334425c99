-- uses: bike_trips
SELECT station_id, data, CAST(sum(p) AS BIGINT) AS partidas, CAST(sum(c) AS BIGINT) AS chegadas,
       (sum(p) - sum(c)) / CAST(sum(p) + sum(c) AS DOUBLE) AS score
FROM (
    SELECT estacao_origem AS station_id, CAST(inicio_ts AS DATE) AS data, 1 AS p, 0 AS c
    FROM bike_trips WHERE estacao_origem IS NOT NULL
    UNION ALL
    SELECT estacao_destino, CAST(fim_ts AS DATE), 0, 1
    FROM bike_trips WHERE estacao_destino IS NOT NULL AND fim_ts IS NOT NULL
) m
GROUP BY station_id, data
HAVING sum(p) + sum(c) > 0
