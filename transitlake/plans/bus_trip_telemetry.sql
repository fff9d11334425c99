-- uses: gps_staging, trips_upsert_silver
SELECT t.trip_id, t.trip_date, t.line_id, t.vehicle_id,
       count(g.event_ts) AS leituras,
       count(*) FILTER (WHERE g.line_id = t.line_id) AS leituras_na_linha,
       avg(g.speed_kmh) AS velocidade_media_kmh,
       max(g.occupancy_pct) AS ocupacao_maxima_pct
FROM trips_upsert_silver t
LEFT JOIN gps_staging g
  ON g.vehicle_id = t.vehicle_id AND NOT g.is_outlier
 AND CAST(g.event_ts AS TIMESTAMP) - INTERVAL 3 HOUR BETWEEN t.departure_ts AND t.arrival_ts
WHERE t.modal = 'onibus'
GROUP BY t.trip_id, t.trip_date, t.line_id, t.vehicle_id
