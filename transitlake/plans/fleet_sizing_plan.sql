-- uses: trips_upsert_silver
WITH counts AS (
    SELECT trip_id, max_load FROM passenger_counts
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY _file DESC, _pos DESC) = 1
), measured AS (
    SELECT t.line_id, hour(t.departure_ts) AS hora, c.max_load, v.capacidade,
           CASE dayofweek(t.departure_ts) WHEN 0 THEN 'sunday' WHEN 6 THEN 'saturday'
                ELSE 'weekday' END AS day_type
    FROM trips_upsert_silver t JOIN counts c USING (trip_id) JOIN vehicles v USING (vehicle_id)
    WHERE t.modal = 'onibus' AND c.max_load >= 0 AND v.capacidade > 0
), loads AS (
    SELECT line_id, day_type, hora, count(*) AS n, sum(max_load) AS load, sum(capacidade) AS room
    FROM measured GROUP BY ALL
), published AS (
    SELECT line_id, day_type, hour(CAST(departure_time AS TIME)) AS hora, count(*) AS partidas
    FROM timetable GROUP BY ALL
)
SELECT line_id, day_type, CAST(hora AS INTEGER) AS hora_local, partidas,
       coalesce(n, 0) AS viagens_medidas, 100.0::DOUBLE * load / room AS lotacao_pct,
       CAST(partidas * load // room + CASE WHEN partidas * load % room > 0 THEN 1 ELSE 0 END AS BIGINT)
           AS partidas_necessarias
FROM published LEFT JOIN loads USING (line_id, day_type, hora)
