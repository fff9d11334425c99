-- uses: trips_upsert_silver
SELECT trip_date, line_id, modal, origin_stop_id, count(*) AS viagens
FROM trips_upsert_silver
GROUP BY trip_date, line_id, modal, origin_stop_id
