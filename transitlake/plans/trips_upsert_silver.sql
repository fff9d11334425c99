-- uses: trips_tagged
SELECT trip_id, modal, line_id, origin_stop_id, dest_stop_id, card_hash, fare_paid, trip_date,
       departure_ts, arrival_ts, duration_min, vehicle_id, created_at,
       arrival_ts < departure_ts AS arrival_before_departure,
       CAST(NULL AS TIMESTAMP) AS _processed_at, 'bronze/viagens' AS _source
FROM trips_tagged WHERE reject_reason IS NULL
