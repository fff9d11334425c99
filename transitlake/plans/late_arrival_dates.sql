WITH raw AS (
    SELECT 'gps_onibus' AS fonte, "timestamp" AS ts, _file FROM bus_positions
    UNION ALL SELECT 'catracas', "timestamp", _file FROM turnstile_taps
    UNION ALL SELECT 'bikes_iot', "timestamp", _file FROM bike_telemetry
), parsed AS (
    SELECT fonte,
        CAST(CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(regexp_extract(ts, '^[0-9-]+T[0-9:.]+') AS TIMESTAMP)
                  - CASE WHEN regexp_matches(ts, '[+-]\d{2}:\d{2}$')
                         THEN to_minutes(CAST((CASE WHEN substr(ts, -6, 1) = '-' THEN -1 ELSE 1 END)
                              * (CAST(substr(ts, -5, 2) AS INTEGER) * 60
                                 + CAST(substr(ts, -2, 2) AS INTEGER)) AS BIGINT))
                         ELSE to_minutes(0) END
        END AS DATE) AS event_date,
        try_cast(regexp_extract(_file, 'ano=(\d{4})/', 1) || '-' || regexp_extract(_file, 'mes=(\d{2})/', 1)
                 || '-' || regexp_extract(_file, 'dia=(\d{2})/', 1) AS DATE) AS landed
    FROM raw
)
SELECT fonte, event_date, count(*) AS linhas_atrasadas, max(landed) AS ultima_chegada
FROM parsed
WHERE event_date IS NOT NULL AND landed > event_date
GROUP BY fonte, event_date
