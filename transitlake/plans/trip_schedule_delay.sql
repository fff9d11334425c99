-- uses: trips_upsert_silver
WITH bus AS (
    SELECT trip_id, line_id, departure_ts FROM trips_upsert_silver WHERE modal = 'onibus'
), candidates AS (
    SELECT b.trip_id, b.departure_ts,
           CAST(b.departure_ts AS DATE) + CAST(t.departure_time AS TIME) AS sched
    FROM bus b JOIN timetable t
      ON t.line_id = b.line_id
     AND t.day_type = CASE dayofweek(b.departure_ts) WHEN 0 THEN 'sunday' WHEN 6 THEN 'saturday'
                           ELSE 'weekday' END
    WHERE b.departure_ts IS NOT NULL
), nearest AS (
    SELECT trip_id, sched,
           row_number() OVER (PARTITION BY trip_id
                              ORDER BY abs(epoch_us(departure_ts) - epoch_us(sched)), sched) AS rn
    FROM candidates
)
SELECT b.trip_id, b.line_id, b.departure_ts, n.sched AS scheduled_ts,
       (epoch_us(b.departure_ts) - epoch_us(n.sched)) / 60000000.0 AS delay_minutes
FROM bus b LEFT JOIN nearest n ON n.trip_id = b.trip_id AND n.rn = 1
