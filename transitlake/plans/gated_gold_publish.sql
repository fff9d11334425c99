-- uses: model_checks
SELECT t.table_name, count(*) FILTER (WHERE NOT c.passed) AS checks_failed,
       count(*) FILTER (WHERE NOT c.passed) = 0 AS published
FROM (VALUES ('kpi_operacional_diario'), ('agg_demanda_por_hora')) t(table_name)
LEFT JOIN model_checks c ON c.model = t.table_name
GROUP BY t.table_name
