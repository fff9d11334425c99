-- uses: trip_schedule_delay
WITH days AS (
    SELECT CAST(d AS DATE) AS data,
           CASE dayofweek(d) WHEN 0 THEN 'sunday' WHEN 6 THEN 'saturday' ELSE 'weekday' END AS day_type
    FROM range(TIMESTAMP '2026-03-16', TIMESTAMP '2026-04-13', INTERVAL 1 DAY) r(d)
), published AS (
    SELECT DISTINCT data, line_id, data + CAST(departure_time AS TIME) AS due
    FROM days JOIN timetable USING (day_type)
)
SELECT p.data, p.line_id, count(*) AS programadas, count(s.due) AS realizadas,
       100.0::DOUBLE * count(s.due) / count(*) AS cumprimento_pct
FROM published p
LEFT JOIN (SELECT DISTINCT line_id, scheduled_ts AS due FROM trip_schedule_delay) s
       ON s.line_id = p.line_id AND s.due = p.due
GROUP BY p.data, p.line_id
