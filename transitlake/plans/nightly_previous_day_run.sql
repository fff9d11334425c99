-- uses: daily_line_kpi
SELECT * FROM daily_line_kpi WHERE data = DATE '2026-04-12'
