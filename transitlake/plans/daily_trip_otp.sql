-- uses: trips_upsert_silver, trip_schedule_delay
SELECT s.trip_date, s.line_id, s.modal, count(*) AS total_viagens, count(*) AS total_passageiros,
       avg(d.delay_minutes) AS atraso_medio_min,
       100.0::DOUBLE * count(*) FILTER (WHERE d.delay_minutes <= 5) / count(*) AS otp_pct
FROM trips_upsert_silver s LEFT JOIN trip_schedule_delay d ON d.trip_id = s.trip_id
GROUP BY s.trip_date, s.line_id, s.modal
