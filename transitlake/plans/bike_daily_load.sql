-- uses: bikes_silver, bike_trips, bike_station_availability
SELECT d.data, d.leituras,
       (SELECT count(*) FROM bike_trips t WHERE CAST(t.inicio_ts AS DATE) = d.data) AS viagens_iniciadas,
       (SELECT count(*) FROM bike_trips t WHERE CAST(t.fim_ts AS DATE) = d.data) AS viagens_encerradas,
       (SELECT count(*) FROM bike_trips t WHERE CAST(t.inicio_ts AS DATE) <= d.data
           AND (t.fim_ts IS NULL OR CAST(t.fim_ts AS DATE) > d.data)) AS viagens_em_curso,
       (SELECT coalesce(sum(a.bicicletas_disponiveis), 0) FROM bike_station_availability a
        WHERE CAST(a.hour_ts AS DATE) = d.data) AS bicicletas_hora
FROM (SELECT data, count(*) AS leituras FROM bikes_silver GROUP BY data) d
