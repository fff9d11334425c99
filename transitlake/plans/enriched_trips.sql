-- uses: trips_upsert_silver, stop_dimension, calendar_dimension
SELECT t.trip_id, t.modal, t.line_id, t.trip_date, t.departure_ts, t.arrival_ts, t.duration_min, t.fare_paid,
       t.vehicle_id, v.tipo AS vehicle_type, v.capacidade AS vehicle_capacity,
       t.origin_stop_id, o.stop_name AS origin_name, o.lat AS origin_lat, o.lon AS origin_lon,
       t.dest_stop_id, d.stop_name AS dest_name, c.dia_da_semana, c.feriado, c.dia_pico
FROM trips_upsert_silver t
LEFT JOIN vehicles v ON v.vehicle_id = t.vehicle_id
LEFT JOIN stop_dimension o ON o.stop_id = t.origin_stop_id
LEFT JOIN stop_dimension d ON d.stop_id = t.dest_stop_id
LEFT JOIN calendar_dimension c ON c.data = t.trip_date
