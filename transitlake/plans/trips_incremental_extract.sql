SELECT trip_id, modal, line_id, origin_stop_id, dest_stop_id, card_hash, fare_paid, trip_date,
       departure_ts, arrival_ts, duration_min, vehicle_id, created_at
FROM trips
WHERE trip_date >= DATE '2026-03-16' AND trip_date < DATE '2026-04-13'
