-- uses: daily_line_kpi, hourly_station_demand
SELECT table_name, column_name, linhas, preenchidas,
       CASE WHEN linhas > 0 THEN 100.0::DOUBLE * preenchidas / linhas END AS completude_pct,
       CASE WHEN linhas > 0 THEN 100.0::DOUBLE * preenchidas / linhas END > 99 AS completo
FROM (
SELECT 'kpi_operacional_diario' AS table_name, 'data' AS column_name, count(*) AS linhas, count(data) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'linha' AS column_name, count(*) AS linhas, count(linha) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'tipo_veiculo' AS column_name, count(*) AS linhas, count(tipo_veiculo) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'veiculos_ativos' AS column_name, count(*) AS linhas, count(veiculos_ativos) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'velocidade_media_kmh' AS column_name, count(*) AS linhas, count(velocidade_media_kmh) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'ocupacao_media_pct' AS column_name, count(*) AS linhas, count(ocupacao_media_pct) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'ocupacao_pico_pct' AS column_name, count(*) AS linhas, count(ocupacao_pico_pct) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'total_leituras' AS column_name, count(*) AS linhas, count(total_leituras) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'total_outliers' AS column_name, count(*) AS linhas, count(total_outliers) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'otp_pct' AS column_name, count(*) AS linhas, count(otp_pct) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, 'classificacao_otp' AS column_name, count(*) AS linhas, count(classificacao_otp) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'kpi_operacional_diario' AS table_name, '_dbt_updated_at' AS column_name, count(*) AS linhas, count(*) AS preenchidas FROM daily_line_kpi
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'estacao' AS column_name, count(*) AS linhas, count(estacao) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'data' AS column_name, count(*) AS linhas, count(data) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'hora_do_dia' AS column_name, count(*) AS linhas, count(hora_do_dia) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'dia_da_semana' AS column_name, count(*) AS linhas, count(dia_da_semana) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'nome_dia' AS column_name, count(*) AS linhas, count(nome_dia) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'total_validacoes' AS column_name, count(*) AS linhas, count(total_validacoes) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'entradas' AS column_name, count(*) AS linhas, count(entradas) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'saidas' AS column_name, count(*) AS linhas, count(saidas) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'receita_total' AS column_name, count(*) AS linhas, count(receita_total) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'passageiros_unicos' AS column_name, count(*) AS linhas, count(passageiros_unicos) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, 'periodo' AS column_name, count(*) AS linhas, count(periodo) AS preenchidas FROM hourly_station_demand
UNION ALL
SELECT 'agg_demanda_por_hora' AS table_name, '_dbt_updated_at' AS column_name, count(*) AS linhas, count(*) AS preenchidas FROM hourly_station_demand
) c
