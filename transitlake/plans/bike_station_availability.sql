-- uses: bikes_silver
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min("timestamp")), date_trunc('hour', max("timestamp")),
                                  INTERVAL 1 HOUR)) AS hour_ts
    FROM bikes_silver
), latest AS (
    SELECT h.hour_ts, b.bike_id, arg_max(b.status, b."timestamp") AS status,
           arg_max_null(b.station_id, b."timestamp") AS station_id
    FROM hours h JOIN bikes_silver b
      ON b."timestamp" < h.hour_ts + INTERVAL 1 HOUR
     AND b."timestamp" >= h.hour_ts + INTERVAL 1 HOUR - INTERVAL 2 HOUR
    GROUP BY h.hour_ts, b.bike_id
)
SELECT station_id, hour_ts, count(DISTINCT bike_id) AS bicicletas_disponiveis
FROM latest
WHERE lower(status) = 'available' AND station_id IS NOT NULL
GROUP BY station_id, hour_ts
