-- uses: trips_upsert_silver
WITH rides AS (
    SELECT *, departure_ts - lag(arrival_ts) OVER card AS wait
    FROM trips_upsert_silver
    WHERE card_hash IS NOT NULL AND arrival_ts >= departure_ts
    WINDOW card AS (PARTITION BY card_hash ORDER BY departure_ts, trip_id)
), numbered AS (
    SELECT *, coalesce(wait BETWEEN INTERVAL 0 MINUTE AND INTERVAL 30 MINUTE, false) AS joined,
           sum(CASE WHEN joined THEN 0 ELSE 1 END) OVER (
               PARTITION BY card_hash ORDER BY departure_ts, trip_id) AS journey
    FROM rides
)
SELECT card_hash, arg_min(trip_id, (departure_ts, trip_id)) AS viagem_inicial,
       min(departure_ts) AS inicio_ts, last(arrival_ts ORDER BY departure_ts, trip_id) AS fim_ts,
       count(*) AS etapas, string_agg(modal, '>' ORDER BY departure_ts, trip_id) AS modais,
       first(origin_stop_id ORDER BY departure_ts, trip_id) AS origem,
       last(dest_stop_id ORDER BY departure_ts, trip_id) AS destino,
       coalesce(sum(epoch_us(wait)) FILTER (WHERE joined), 0) / 60000000.0::DOUBLE AS espera_min,
       CAST(coalesce(sum(fare_paid), 0) AS DECIMAL(16,2)) AS tarifa_total
FROM numbered GROUP BY card_hash, journey
