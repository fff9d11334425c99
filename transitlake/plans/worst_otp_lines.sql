-- uses: daily_trip_otp
SELECT CAST(row_number() OVER (ORDER BY media_otp, line_id) AS INTEGER) AS posicao, line_id, media_otp, dias
FROM (SELECT line_id, avg(otp_pct) AS media_otp, count(*) AS dias
      FROM daily_trip_otp
      WHERE modal = 'onibus' AND line_id IS NOT NULL AND trip_date >= DATE '2026-04-13' - INTERVAL 30 DAY
      GROUP BY line_id) l
ORDER BY posicao
LIMIT 10
