-- uses: trips_upsert_silver, weather_hourly
WITH travel AS (
    SELECT date_trunc('hour', departure_ts + INTERVAL 3 HOUR) AS hour_ts,
           avg((epoch_us(arrival_ts) - epoch_us(departure_ts)) / 60000000.0) AS v
    FROM trips_upsert_silver
    WHERE modal = 'onibus' AND departure_ts IS NOT NULL AND arrival_ts IS NOT NULL
      AND arrival_ts >= departure_ts
    GROUP BY 1
), joined AS (
    SELECT w.precip_mm AS p, t.v
    FROM travel t JOIN weather_hourly w ON w.hour_ts = t.hour_ts
    WHERE w.precip_mm IS NOT NULL
)
SELECT count(*) AS horas,
       CASE WHEN count(*) >= 2 AND stddev_pop(p) > 0 AND stddev_pop(v) > 0 THEN corr(p, v) END AS correlacao,
       count(*) FILTER (WHERE p > 0) AS horas_chuva, count(*) FILTER (WHERE p = 0) AS horas_secas,
       avg(v) FILTER (WHERE p > 0) AS media_chuva, avg(v) FILTER (WHERE p = 0) AS media_seca
FROM joined
