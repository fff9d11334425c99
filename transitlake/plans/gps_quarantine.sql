-- uses: gps_tagged
SELECT vehicle_id, line_id, direction, lat, lon, speed_kmh, occupancy_pct, engine_on, door_open, status,
       "timestamp", schema_version, _file, _pos, reject_reason AS _reject_reason
FROM gps_tagged WHERE reject_reason IS NOT NULL
