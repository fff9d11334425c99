-- uses: gps_silver
SELECT vehicle_id, line_id, direction, lat, lon, speed_kmh, CAST(occupancy_pct AS INTEGER) AS occupancy_pct,
       is_outlier, status, "timestamp" AS event_ts, CAST("timestamp" AS DATE) AS event_date,
       tipo AS vehicle_type, CAST(capacidade AS INTEGER) AS vehicle_capacity, _processed_at, _source
FROM gps_silver
WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
