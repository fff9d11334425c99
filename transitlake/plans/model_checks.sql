-- uses: gps_staging, taps_staging, daily_line_kpi, hourly_station_demand
SELECT model, column_name, check_type, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (
SELECT 'stg_gps_onibus' AS model, 'vehicle_id' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE vehicle_id IS NULL) AS failures FROM gps_staging
UNION ALL
SELECT 'stg_gps_onibus' AS model, 'line_id' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE line_id IS NULL) AS failures FROM gps_staging
UNION ALL
SELECT 'stg_gps_onibus' AS model, 'lat' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE lat IS NULL) AS failures FROM gps_staging
UNION ALL
SELECT 'stg_gps_onibus' AS model, 'lon' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE lon IS NULL) AS failures FROM gps_staging
UNION ALL
SELECT 'stg_gps_onibus' AS model, 'speed_kmh' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE speed_kmh IS NULL) AS failures FROM gps_staging
UNION ALL
SELECT 'stg_gps_onibus' AS model, 'status' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE status IS NULL) AS failures FROM gps_staging
UNION ALL
SELECT 'stg_gps_onibus' AS model, 'is_outlier' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE is_outlier IS NULL) AS failures FROM gps_staging
UNION ALL
SELECT 'stg_catracas' AS model, 'event_id' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE event_id IS NULL) AS failures FROM taps_staging
UNION ALL
SELECT 'stg_catracas' AS model, 'station_id' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE station_id IS NULL) AS failures FROM taps_staging
UNION ALL
SELECT 'stg_catracas' AS model, 'direction' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE direction IS NULL) AS failures FROM taps_staging
UNION ALL
SELECT 'stg_catracas' AS model, 'card_hash' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE card_hash IS NULL) AS failures FROM taps_staging
UNION ALL
SELECT 'stg_catracas' AS model, 'card_type' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE card_type IS NULL) AS failures FROM taps_staging
UNION ALL
SELECT 'kpi_operacional_diario' AS model, 'linha' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE linha IS NULL) AS failures FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS model, 'data' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE data IS NULL) AS failures FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS model, 'otp_pct' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE otp_pct IS NULL) AS failures FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS model, 'veiculos_ativos' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE veiculos_ativos IS NULL) AS failures FROM daily_line_kpi
UNION ALL
SELECT 'agg_demanda_por_hora' AS model, 'estacao' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE estacao IS NULL) AS failures FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS model, 'hora_do_dia' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE hora_do_dia IS NULL) AS failures FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS model, 'total_validacoes' AS column_name, 'not_null' AS check_type,
       count(*) FILTER (WHERE total_validacoes IS NULL) AS failures FROM hourly_station_demand
UNION ALL
SELECT 'stg_gps_onibus', 'status', 'accepted_values', count(DISTINCT status) FILTER (WHERE status NOT IN ('on_route', 'at_stop', 'delayed', 'out_of_service'))
FROM gps_staging
UNION ALL
SELECT 'stg_gps_onibus', 'direction', 'accepted_values', count(DISTINCT direction) FILTER (WHERE direction NOT IN ('IDA', 'VOLTA'))
FROM gps_staging
UNION ALL
SELECT 'stg_catracas', 'direction', 'accepted_values', count(DISTINCT direction) FILTER (WHERE direction NOT IN ('ENTRY', 'EXIT'))
FROM taps_staging
UNION ALL
SELECT 'stg_catracas', 'card_type', 'accepted_values', count(DISTINCT card_type) FILTER (WHERE card_type NOT IN ('SINGLE', 'MONTHLY', 'STUDENT', 'SENIOR'))
FROM taps_staging
UNION ALL
SELECT 'kpi_operacional_diario', 'classificacao_otp', 'accepted_values', count(DISTINCT classificacao_otp) FILTER (WHERE classificacao_otp NOT IN ('BOM', 'REGULAR', 'CRITICO'))
FROM daily_line_kpi
UNION ALL
SELECT 'agg_demanda_por_hora', 'periodo', 'accepted_values', count(DISTINCT periodo) FILTER (WHERE periodo NOT IN ('pico_manha', 'pico_tarde', 'fora_pico', 'noturno'))
FROM hourly_station_demand
UNION ALL
SELECT 'stg_catracas', 'event_id', 'unique', count(*)
FROM (SELECT event_id FROM taps_staging WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1) d
) c
