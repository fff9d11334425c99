-- uses: taps_silver, taps_staging, passengers_by_hour
SELECT station_id AS estacao, event_date AS data, hora_do_dia,
       CAST(dayofweek(event_date) AS INTEGER) AS dia_da_semana,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dayofweek(event_date) + 1]
           AS nome_dia,
       CAST(sum(total_eventos) AS BIGINT) AS total_validacoes,
       CAST(sum(CASE WHEN direction = 'ENTRY' THEN total_eventos ELSE 0 END) AS BIGINT) AS entradas,
       CAST(sum(CASE WHEN direction = 'EXIT' THEN total_eventos ELSE 0 END) AS BIGINT) AS saidas,
       CAST(sum(receita_total) AS DECIMAL(26,2)) AS receita_total,
       CAST(sum(passageiros_unicos) AS BIGINT) AS passageiros_unicos,
       CASE WHEN hora_do_dia BETWEEN 6 AND 9 THEN 'pico_manha'
            WHEN hora_do_dia BETWEEN 17 AND 20 THEN 'pico_tarde'
            WHEN hora_do_dia BETWEEN 10 AND 16 THEN 'fora_pico'
            ELSE 'noturno' END AS periodo,
       CAST(NULL AS TIMESTAMP) AS _dbt_updated_at
FROM passengers_by_hour
GROUP BY station_id, event_date, hora_do_dia
