-- uses: taps_staging, trips_upsert_silver
SELECT data, modal, card_type, count(*) AS transacoes,
       CAST(coalesce(sum(fare_paid), 0) AS DECIMAL(16,2)) AS receita
FROM (
    SELECT event_date AS data, 'metro' AS modal, card_type, fare_paid
    FROM taps_staging WHERE direction = 'ENTRY'
    UNION ALL
    SELECT trip_date, modal, 'UNKNOWN', fare_paid
    FROM trips_upsert_silver WHERE modal IN ('onibus', 'bicicleta')
) f
GROUP BY data, modal, card_type
