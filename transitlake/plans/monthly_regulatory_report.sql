-- uses: trips_upsert_silver, trip_schedule_delay, daily_revenue, daily_line_kpi
WITH t AS (
    SELECT CAST(date_trunc('month', s.trip_date) AS DATE) AS mes, s.modal, count(*) AS viagens,
           count(*) FILTER (WHERE d.delay_minutes <= 5) AS pontuais
    FROM trips_upsert_silver s LEFT JOIN trip_schedule_delay d ON d.trip_id = s.trip_id
    GROUP BY 1, 2
), r AS (
    SELECT CAST(date_trunc('month', data) AS DATE) AS mes, modal, sum(receita) AS receita
    FROM daily_revenue GROUP BY 1, 2
), k AS (
    SELECT CAST(date_trunc('month', data) AS DATE) AS mes, count(*) AS criticas
    FROM daily_line_kpi WHERE classificacao_otp = 'CRITICO' GROUP BY 1
), keys AS (
    SELECT mes, modal FROM t UNION SELECT mes, modal FROM r
)
SELECT keys.mes, keys.modal, CAST(coalesce(t.viagens, 0) AS BIGINT) AS viagens,
       CASE WHEN keys.modal = 'onibus' AND coalesce(t.viagens, 0) > 0
            THEN 100.0::DOUBLE * t.pontuais / t.viagens END AS otp_pct,
       CAST(coalesce(r.receita, 0) AS DECIMAL(26,2)) AS receita,
       CASE WHEN keys.modal = 'onibus' THEN CAST(coalesce(k.criticas, 0) AS BIGINT) END AS linhas_dia_criticas
FROM keys
LEFT JOIN t ON t.mes = keys.mes AND t.modal = keys.modal
LEFT JOIN r ON r.mes = keys.mes AND r.modal = keys.modal
LEFT JOIN k ON k.mes = keys.mes
WHERE keys.modal IN ('onibus', 'metro', 'bicicleta')
