SELECT vehicle_id, line_id, direction, lat, lon, speed_kmh, occupancy_pct, engine_on, door_open, status,
       "timestamp", schema_version,
       regexp_extract(_file, '(?:^|/)ano=([^/]+)/', 1) AS ano, regexp_extract(_file, '(?:^|/)mes=([^/]+)/', 1) AS mes,
       regexp_extract(_file, '(?:^|/)dia=([^/]+)/', 1) AS dia, regexp_extract(_file, '(?:^|/)hora=([^/]+)/', 1) AS hora
FROM bus_positions
