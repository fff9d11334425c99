-- uses: bike_trips, weather_hourly
WITH starts AS (
    SELECT date_trunc('hour', inicio_ts) AS hour_ts, count(*) AS v FROM bike_trips GROUP BY 1
), joined AS (
    SELECT w.precip_mm AS p, CAST(s.v AS DOUBLE) AS v
    FROM starts s JOIN weather_hourly w ON w.hour_ts = s.hour_ts
    WHERE w.precip_mm IS NOT NULL
)
SELECT count(*) AS horas,
       CASE WHEN count(*) >= 2 AND stddev_pop(p) > 0 AND stddev_pop(v) > 0 THEN corr(p, v) END AS correlacao,
       count(*) FILTER (WHERE p > 0) AS horas_chuva, count(*) FILTER (WHERE p = 0) AS horas_secas,
       avg(v) FILTER (WHERE p > 0) AS media_chuva, avg(v) FILTER (WHERE p = 0) AS media_seca
FROM joined
