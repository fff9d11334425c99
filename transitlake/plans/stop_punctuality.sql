-- uses: gps_staging
WITH parsed AS (
    SELECT r.*, CASE WHEN regexp_full_match(r."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(regexp_extract(r."timestamp", '^[0-9-]+T[0-9:.]+') AS TIMESTAMP)
              - CASE WHEN regexp_matches(r."timestamp", '[+-]\d{2}:\d{2}$')
                     THEN to_minutes(CAST((CASE WHEN substr(r."timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                          * (CAST(substr(r."timestamp", -5, 2) AS INTEGER) * 60
                             + CAST(substr(r."timestamp", -2, 2) AS INTEGER)) AS BIGINT))
                     ELSE to_minutes(0) END END AS event_ts
    FROM reading_stops r
), logged AS (
    SELECT * FROM parsed WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_ts ORDER BY _file DESC, _pos DESC) = 1
), calls AS (
    SELECT g.line_id, l.stop_id,
           (epoch_us(g.event_ts - INTERVAL 3 HOUR) - epoch_us(l.scheduled_ts)) / 60000000.0::DOUBLE AS delay
    FROM gps_staging g JOIN logged l USING (vehicle_id, event_ts)
    WHERE l.stop_id IS NOT NULL AND l.scheduled_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, l.stop_id, l.scheduled_ts ORDER BY event_ts) = 1
)
SELECT line_id, stop_id, count(*) AS passagens, avg(delay) AS atraso_medio_min,
       100.0::DOUBLE * count(*) FILTER (WHERE delay <= 5) / count(*) AS otp_pct
FROM calls GROUP BY line_id, stop_id
