-- uses: gps_silver
SELECT * FROM gps_silver WHERE data IN (DATE '2026-03-16', DATE '2026-04-12')
