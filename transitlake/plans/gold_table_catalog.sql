-- uses: daily_line_kpi, hourly_station_demand
SELECT 'kpi_operacional_diario' AS table_name, count(*) AS "rows" FROM daily_line_kpi
UNION ALL
SELECT 'agg_demanda_por_hora', count(*) FROM hourly_station_demand
