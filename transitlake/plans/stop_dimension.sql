-- uses: trips_upsert_silver, taps_staging, bikes_silver
WITH ids AS (
    SELECT stop_id FROM stops
    UNION SELECT origin_stop_id FROM trips_upsert_silver WHERE origin_stop_id IS NOT NULL
    UNION SELECT dest_stop_id FROM trips_upsert_silver WHERE dest_stop_id IS NOT NULL
    UNION SELECT station_id FROM taps_staging WHERE station_id IS NOT NULL
    UNION SELECT station_id FROM bikes_silver WHERE station_id IS NOT NULL
), observed AS (
    SELECT station_id, avg(lat) AS olat, avg(lon) AS olon
    FROM bikes_silver WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT i.stop_id, s.modal, s.stop_name,
       CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL THEN s.lat
            WHEN o.olat IS NOT NULL AND o.olon IS NOT NULL THEN o.olat END AS lat,
       CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL THEN s.lon
            WHEN o.olat IS NOT NULL AND o.olon IS NOT NULL THEN o.olon END AS lon,
       CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL THEN 'cadastro'
            WHEN o.olat IS NOT NULL AND o.olon IS NOT NULL THEN 'observada' END AS posicao_origem,
       s.stop_id IS NOT NULL AS cadastrada
FROM ids i LEFT JOIN stops s ON s.stop_id = i.stop_id LEFT JOIN observed o ON o.station_id = i.stop_id
