-- uses: gps_silver, gps_staging
SELECT event_date, line_id, vehicle_id, vehicle_type, vehicle_capacity,
       avg(speed_kmh) AS velocidade_media_kmh,
       avg(occupancy_pct) AS ocupacao_media_pct,
       CAST(max(occupancy_pct) AS INTEGER) AS ocupacao_maxima_pct,
       count(*) AS leituras_gps,
       count(*) FILTER (WHERE is_outlier) AS leituras_outlier,
       count(*) FILTER (WHERE speed_kmh > 10 AND status IS NOT NULL AND status <> 'out_of_service')
           AS leituras_em_operacao
FROM gps_staging
WHERE is_outlier = false
GROUP BY event_date, line_id, vehicle_id, vehicle_type, vehicle_capacity
