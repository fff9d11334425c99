-- uses: hourly_station_demand, weather_hourly
WITH demand AS (
    SELECT data + to_hours(CAST(hora_do_dia AS BIGINT)) AS hour_ts, sum(total_validacoes) AS v
    FROM hourly_station_demand GROUP BY 1
), joined AS (
    SELECT w.precip_mm AS p, CAST(d.v AS DOUBLE) AS v
    FROM demand d JOIN weather_hourly w ON w.hour_ts = d.hour_ts
    WHERE w.precip_mm IS NOT NULL
)
SELECT count(*) AS horas,
       CASE WHEN count(*) >= 2 AND stddev_pop(p) > 0 AND stddev_pop(v) > 0 THEN corr(p, v) END AS correlacao,
       count(*) FILTER (WHERE p > 0) AS horas_chuva, count(*) FILTER (WHERE p = 0) AS horas_secas,
       avg(v) FILTER (WHERE p > 0) AS media_chuva, avg(v) FILTER (WHERE p = 0) AS media_seca
FROM joined
