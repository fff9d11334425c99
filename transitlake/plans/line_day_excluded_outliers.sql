-- uses: gps_staging
SELECT event_date AS data, line_id AS linha, vehicle_type AS tipo_veiculo,
       count(*) FILTER (WHERE is_outlier) AS outliers_excluidos, count(*) AS leituras_totais
FROM gps_staging
GROUP BY event_date, line_id, vehicle_type
