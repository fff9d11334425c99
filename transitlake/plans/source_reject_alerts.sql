-- uses: cleaning_run_metrics
SELECT fonte, r AS taxa_rejeicao_pct, r > 5 AS alerta
FROM (SELECT fonte, CASE WHEN lidas = 0 THEN 0.0
                         ELSE 100.0::DOUBLE * (lidas - escritas) / lidas END AS r
      FROM cleaning_run_metrics) m
