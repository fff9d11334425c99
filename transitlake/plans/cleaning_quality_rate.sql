-- uses: cleaning_run_metrics
SELECT CAST(sum(lidas) AS BIGINT) AS lidas, CAST(sum(escritas) AS BIGINT) AS escritas,
       CASE WHEN sum(lidas) = 0 THEN 0.0 ELSE 100.0::DOUBLE * sum(escritas) / sum(lidas) END
           AS taxa_qualidade_pct,
       CASE WHEN sum(lidas) = 0 THEN 0.0 ELSE 100.0::DOUBLE * sum(escritas) / sum(lidas) END > 99
           AS meta_atingida
FROM cleaning_run_metrics
