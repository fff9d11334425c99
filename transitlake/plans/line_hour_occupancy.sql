-- uses: gps_staging
SELECT line_id, CAST(hour(event_ts - INTERVAL 3 HOUR) AS INTEGER) AS hora_local,
       count(*) AS leituras, avg(occupancy_pct) AS ocupacao_media,
       CAST(max(occupancy_pct) AS INTEGER) AS ocupacao_maxima,
       100.0::DOUBLE * count(*) FILTER (WHERE occupancy_pct >= 90) / count(*) AS pct_lotado
FROM gps_staging
WHERE is_outlier = false AND occupancy_pct IS NOT NULL
GROUP BY line_id, hour(event_ts - INTERVAL 3 HOUR)
