-- uses: trips_upsert_silver
WITH departures AS (
    SELECT DISTINCT trip_date, line_id, origin_stop_id, departure_ts
    FROM trips_upsert_silver
    WHERE modal = 'onibus' AND line_id IS NOT NULL AND origin_stop_id IS NOT NULL
      AND departure_ts IS NOT NULL
), gaps AS (
    SELECT trip_date, line_id,
           (epoch_us(departure_ts) - epoch_us(lag(departure_ts) OVER (
               PARTITION BY trip_date, line_id, origin_stop_id ORDER BY departure_ts))) / 60000000.0 AS gap
    FROM departures
)
SELECT trip_date, line_id, avg(gap) AS headway_medio_min, count(gap) AS intervalos
FROM gaps WHERE gap IS NOT NULL
GROUP BY trip_date, line_id
