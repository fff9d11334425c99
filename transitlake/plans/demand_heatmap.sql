-- uses: hourly_station_demand
SELECT CAST(floor(s.lat / 0.01) AS BIGINT) AS cel_lat, CAST(floor(s.lon / 0.01) AS BIGINT) AS cel_lon,
       d.hora_do_dia, CAST(sum(d.total_validacoes) AS BIGINT) AS total_validacoes,
       count(DISTINCT d.estacao) AS estacoes
FROM hourly_station_demand d JOIN stops s ON s.stop_id = d.estacao
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
GROUP BY 1, 2, 3
