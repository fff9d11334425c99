-- uses: gps_staging
SELECT line_id, CAST(hour(event_ts - INTERVAL 3 HOUR) AS INTEGER) AS hora_local,
       count(*) AS leituras, avg(speed_kmh) AS velocidade_media,
       quantile_cont(speed_kmh, 0.1) AS velocidade_p10
FROM gps_staging
WHERE is_outlier = false
GROUP BY line_id, hour(event_ts - INTERVAL 3 HOUR)
