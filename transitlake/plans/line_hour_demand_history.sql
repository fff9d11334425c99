-- uses: trips_upsert_silver
SELECT line_id, CAST(dayofweek(trip_date) AS INTEGER) AS dia_da_semana,
       CAST(hour(departure_ts) AS INTEGER) AS hora_local, count(*) AS viagens,
       count(DISTINCT trip_date) AS dias, count(*) / CAST(count(DISTINCT trip_date) AS DOUBLE) AS media_viagens_dia
FROM trips_upsert_silver
WHERE line_id IS NOT NULL AND departure_ts IS NOT NULL
GROUP BY line_id, dayofweek(trip_date), hour(departure_ts)
