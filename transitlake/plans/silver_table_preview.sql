-- uses: gps_silver
SELECT vehicle_id, line_id, "timestamp", speed_kmh, occupancy_pct, status, is_outlier, data
FROM gps_silver
ORDER BY "timestamp", vehicle_id
LIMIT 3
