-- uses: gps_staging, taps_staging, bikes_silver, trips_upsert_silver
WITH rel AS (
    SELECT 'gps_staging.vehicle_id' AS child, 'vehicles.vehicle_id' AS parent, vehicle_id AS k,
           vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) AS hit
    FROM gps_staging WHERE vehicle_id IS NOT NULL
    UNION ALL
    SELECT 'taps_staging.station_id', 'stops.stop_id', station_id, station_id IN (SELECT stop_id FROM stops)
    FROM taps_staging WHERE station_id IS NOT NULL
    UNION ALL
    SELECT 'bikes_silver.station_id', 'stops.stop_id', station_id, station_id IN (SELECT stop_id FROM stops)
    FROM bikes_silver WHERE station_id IS NOT NULL
    UNION ALL
    SELECT 'trips_upsert_silver.origin_stop_id', 'stops.stop_id', origin_stop_id,
           origin_stop_id IN (SELECT stop_id FROM stops)
    FROM trips_upsert_silver WHERE origin_stop_id IS NOT NULL
    UNION ALL
    SELECT 'trips_upsert_silver.dest_stop_id', 'stops.stop_id', dest_stop_id,
           dest_stop_id IN (SELECT stop_id FROM stops)
    FROM trips_upsert_silver WHERE dest_stop_id IS NOT NULL
    UNION ALL
    SELECT 'trips_upsert_silver.vehicle_id', 'vehicles.vehicle_id', vehicle_id,
           vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
    FROM trips_upsert_silver WHERE modal = 'onibus' AND vehicle_id IS NOT NULL
    UNION ALL
    SELECT 'timetable.origin_stop_id', 'stops.stop_id', origin_stop_id, origin_stop_id IN (SELECT stop_id FROM stops)
    FROM timetable WHERE origin_stop_id IS NOT NULL
), names AS (
    SELECT * FROM (VALUES ('gps_staging.vehicle_id', 'vehicles.vehicle_id'),
                          ('taps_staging.station_id', 'stops.stop_id'),
                          ('bikes_silver.station_id', 'stops.stop_id'),
                          ('trips_upsert_silver.origin_stop_id', 'stops.stop_id'),
                          ('trips_upsert_silver.dest_stop_id', 'stops.stop_id'),
                          ('trips_upsert_silver.vehicle_id', 'vehicles.vehicle_id'),
                          ('timetable.origin_stop_id', 'stops.stop_id')) v(child, parent)
)
SELECT n.child, n.parent, count(r.k) AS child_rows, count(r.k) FILTER (WHERE NOT r.hit) AS orphans,
       count(r.k) FILTER (WHERE NOT r.hit) = 0 AS passed
FROM names n LEFT JOIN rel r ON r.child = n.child AND r.parent = n.parent
GROUP BY n.child, n.parent
