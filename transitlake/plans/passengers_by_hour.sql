-- uses: taps_silver, taps_staging
SELECT station_id, event_date, CAST(hour(event_ts) AS INTEGER) AS hora_do_dia, direction, card_type,
       count(*) AS total_eventos,
       CAST(sum(fare_paid) AS DECIMAL(16,2)) AS receita_total,
       CAST(sum(fare_paid) AS DOUBLE) / count(*) AS ticket_medio,
       count(DISTINCT card_hash) AS passageiros_unicos
FROM taps_staging
GROUP BY station_id, event_date, hour(event_ts), direction, card_type
