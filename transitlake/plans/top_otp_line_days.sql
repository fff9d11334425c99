-- uses: daily_line_kpi
SELECT CAST(row_number() OVER (ORDER BY (sign(otp_pct) * floor(abs(otp_pct) * 10 + 0.5 + 1e-9) / 10) DESC, data DESC, linha ASC NULLS LAST,
                                    tipo_veiculo ASC NULLS LAST) AS INTEGER) AS posicao,
       linha, data, veiculos_ativos, (sign(otp_pct) * floor(abs(otp_pct) * 10 + 0.5 + 1e-9) / 10) AS otp_pct, classificacao_otp
FROM daily_line_kpi
ORDER BY posicao
LIMIT 10
