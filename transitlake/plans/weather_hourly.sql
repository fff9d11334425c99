SELECT date_trunc('hour', inst) AS hour_ts, avg(precip_mm) AS precip_mm, count(*) AS leituras
FROM (
    SELECT w.*,
        CASE WHEN regexp_full_match(w."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_extract(w."timestamp", '^[0-9-]+T[0-9:.]+') AS TIMESTAMP)
                  - CASE WHEN regexp_matches(w."timestamp", '[+-]\d{2}:\d{2}$')
                         THEN to_minutes(CAST((CASE WHEN substr(w."timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                              * (CAST(substr(w."timestamp", -5, 2) AS INTEGER) * 60
                                 + CAST(substr(w."timestamp", -2, 2) AS INTEGER)) AS BIGINT))
                         ELSE to_minutes(0) END
        END AS inst
    FROM weather_readings w
) r
WHERE inst IS NOT NULL
GROUP BY 1
