-- uses: bikes_silver
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min("timestamp")), date_trunc('hour', max("timestamp")),
                                  INTERVAL 1 HOUR)) AS hour_ts
    FROM bikes_silver
), latest AS (
    SELECT h.hour_ts, b.*
    FROM hours h JOIN bikes_silver b
      ON b."timestamp" < h.hour_ts + INTERVAL 1 HOUR
     AND b."timestamp" >= h.hour_ts + INTERVAL 1 HOUR - INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY h.hour_ts, b.bike_id ORDER BY b."timestamp" DESC) = 1
)
SELECT station_id, hour_ts, count(DISTINCT bike_id) AS bicicletas_bateria_baixa,
       min(battery_pct) AS bateria_minima
FROM latest
WHERE lower(status) = 'available' AND station_id IS NOT NULL AND battery_pct < 20
GROUP BY station_id, hour_ts
