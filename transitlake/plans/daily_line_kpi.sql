-- uses: gps_silver, gps_staging, vehicle_day_stats
SELECT data, linha, tipo_veiculo, veiculos_ativos, velocidade_media_kmh, ocupacao_media_pct,
       ocupacao_pico_pct, total_leituras, total_outliers, otp_pct,
       CASE WHEN otp_pct >= 90 THEN 'BOM' WHEN otp_pct >= 75 THEN 'REGULAR' ELSE 'CRITICO' END
           AS classificacao_otp,
       CAST(NULL AS TIMESTAMP) AS _dbt_updated_at
FROM (
    SELECT event_date AS data, line_id AS linha, vehicle_type AS tipo_veiculo,
           count(DISTINCT vehicle_id) AS veiculos_ativos,
           (sign(avg(velocidade_media_kmh)) * floor(abs(avg(velocidade_media_kmh)) * 10 + 0.5 + 1e-9) / 10) AS velocidade_media_kmh,
           (sign(avg(ocupacao_media_pct)) * floor(abs(avg(ocupacao_media_pct)) * 10 + 0.5 + 1e-9) / 10) AS ocupacao_media_pct,
           CAST(max(ocupacao_maxima_pct) AS INTEGER) AS ocupacao_pico_pct,
           CAST(sum(leituras_gps) AS BIGINT) AS total_leituras,
           CAST(sum(leituras_outlier) AS BIGINT) AS total_outliers,
           (sign(100.0::DOUBLE * sum(leituras_em_operacao) / sum(leituras_gps)) * floor(abs(100.0::DOUBLE * sum(leituras_em_operacao) / sum(leituras_gps)) * 100 + 0.5 + 1e-9) / 100) AS otp_pct
    FROM vehicle_day_stats
    GROUP BY event_date, line_id, vehicle_type
) k
