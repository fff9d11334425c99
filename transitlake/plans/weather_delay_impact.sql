-- uses: trip_schedule_delay, weather_hourly
WITH delay AS (
    SELECT date_trunc('hour', departure_ts + INTERVAL 3 HOUR) AS hour_ts, avg(delay_minutes) AS v
    FROM trip_schedule_delay WHERE delay_minutes IS NOT NULL GROUP BY 1
), joined AS (
    SELECT w.precip_mm AS p, d.v
    FROM delay d JOIN weather_hourly w ON w.hour_ts = d.hour_ts
    WHERE w.precip_mm IS NOT NULL
)
SELECT count(*) AS horas,
       CASE WHEN count(*) >= 2 AND stddev_pop(p) > 0 AND stddev_pop(v) > 0 THEN corr(p, v) END AS correlacao,
       count(*) FILTER (WHERE p > 0) AS horas_chuva, count(*) FILTER (WHERE p = 0) AS horas_secas,
       avg(v) FILTER (WHERE p > 0) AS media_chuva, avg(v) FILTER (WHERE p = 0) AS media_seca
FROM joined
