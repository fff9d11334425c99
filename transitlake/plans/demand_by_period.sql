-- uses: hourly_station_demand
SELECT periodo, CAST(sum(total_validacoes) AS BIGINT) AS total,
       CAST((sign(avg(receita_total)) * floor(abs(avg(receita_total)) * 100 + 0.5 + 1e-9) / 100) AS DOUBLE) AS receita_media
FROM hourly_station_demand
GROUP BY periodo
ORDER BY total DESC
