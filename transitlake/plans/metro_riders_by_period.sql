-- uses: taps_staging
SELECT p.periodo, date_trunc(p.unidade, event_date)::DATE AS inicio, e.estacao,
       count(DISTINCT card_hash) AS cartoes
FROM taps_staging,
     (VALUES ('dia', 'day'), ('semana', 'week'), ('mes', 'month')) p(periodo, unidade),
     LATERAL (SELECT station_id AS estacao UNION ALL SELECT NULL) e
GROUP BY ALL
