-- uses: taps_staging
SELECT station_id AS estacao, event_date AS data, CAST(hour(event_ts) AS INTEGER) AS hora_do_dia,
       count(DISTINCT card_hash) AS cartoes_distintos
FROM taps_staging
GROUP BY station_id, event_date, hour(event_ts)
