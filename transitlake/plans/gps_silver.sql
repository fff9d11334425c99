-- uses: gps_tagged
SELECT t.vehicle_id, t.line_id, t.direction, t.lat, t.lon, t.speed_kmh, t.occupancy_pct, t.engine_on,
       t.door_open, t.status, t.inst AS "timestamp", t.schema_version, t.speed_kmh > 120 AS is_outlier,
       v.tipo, v.capacidade, CAST(NULL AS TIMESTAMP) AS _processed_at, 'bronze/gps_onibus' AS _source,
       CAST(t.inst AS DATE) AS data
FROM gps_tagged t LEFT JOIN vehicles v ON v.vehicle_id = t.vehicle_id
WHERE t.reject_reason IS NULL
