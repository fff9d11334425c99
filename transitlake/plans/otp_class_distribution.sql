-- uses: daily_line_kpi
SELECT classificacao_otp, count(*) AS linhas, (sign(avg(otp_pct)) * floor(abs(avg(otp_pct)) * 10 + 0.5 + 1e-9) / 10) AS otp_medio
FROM daily_line_kpi
GROUP BY classificacao_otp
