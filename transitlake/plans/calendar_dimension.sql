SELECT CAST(g.d AS DATE) AS data, CAST(year(g.d) AS INTEGER) AS ano, CAST(month(g.d) AS INTEGER) AS mes,
       CAST(day(g.d) AS INTEGER) AS dia, CAST(dayofweek(g.d) AS INTEGER) AS dia_da_semana,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dayofweek(g.d) + 1] AS nome_dia,
       h.name IS NOT NULL AS feriado, h.name AS nome_feriado,
       dayofweek(g.d) BETWEEN 1 AND 5 AND h.name IS NULL AS dia_pico
FROM (SELECT unnest(generate_series(DATE '2026-03-16', DATE '2026-04-12', INTERVAL 1 DAY)) AS d) g
LEFT JOIN holidays h ON h.holiday_date = CAST(g.d AS DATE)
