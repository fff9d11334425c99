WITH extracts AS (
    SELECT *, strptime(regexp_extract(_file, 'ano=(\d+)/mes=(\d+)/dia=(\d+)', ['y', 'm', 'd']).y
        || regexp_extract(_file, 'mes=(\d+)', 1) || regexp_extract(_file, 'dia=(\d+)', 1), '%Y%m%d')::DATE AS dia
    FROM trips),
dias AS (SELECT dia, count(*) AS linhas FROM extracts GROUP BY dia),
-- The version of each trip that counts after each day's load.
atuais AS (
    SELECT d.dia, e.trip_id,
           row(e.modal, e.line_id, e.origin_stop_id, e.dest_stop_id, e.card_hash, e.fare_paid, e.trip_date,
               e.departure_ts, e.arrival_ts, e.duration_min, e.vehicle_id, e.created_at) AS valores,
           e.modal IN ('onibus', 'metro', 'bicicleta') AND e.trip_date IS NOT NULL AS valida
    FROM dias d JOIN extracts e ON e.dia <= d.dia
    WHERE e.trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.dia, e.trip_id ORDER BY e._file DESC, e._pos DESC) = 1),
silver AS (SELECT dia, trip_id, valores FROM atuais WHERE valida),
ordem AS (SELECT dia, linhas, lag(dia) OVER (ORDER BY dia) AS anterior FROM dias),
depois AS (SELECT o.dia, s.trip_id, s.valores FROM ordem o JOIN silver s ON s.dia = o.dia),
antes AS (SELECT o.dia, s.trip_id, s.valores FROM ordem o JOIN silver s ON s.dia = o.anterior),
mudancas AS (
    SELECT coalesce(d.dia, a.dia) AS dia, count(*) FILTER (a.trip_id IS NULL) AS novas,
           count(*) FILTER (a.valores IS DISTINCT FROM d.valores AND a.trip_id IS NOT NULL AND d.trip_id IS NOT NULL) AS atualizadas,
           count(*) FILTER (d.trip_id IS NULL) AS removidas, count(d.trip_id) AS total_silver
    FROM depois d FULL JOIN antes a ON a.dia = d.dia AND a.trip_id = d.trip_id GROUP BY 1)
SELECT o.dia AS data_extracao, o.linhas, coalesce(novas, 0) AS novas, coalesce(atualizadas, 0) AS atualizadas,
       coalesce(removidas, 0) AS removidas, coalesce(total_silver, 0) AS total_silver
FROM ordem o LEFT JOIN mudancas m ON m.dia = o.dia
