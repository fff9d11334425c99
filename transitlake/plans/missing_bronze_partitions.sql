WITH expected AS (
    SELECT 'gps_onibus' AS fonte, unnest(generate_series(TIMESTAMP '2026-03-16 00:00:00',
           TIMESTAMP '2026-04-12 23:00:00', INTERVAL 1 HOUR)) AS partition_start, 'hour' AS grain
    UNION ALL
    SELECT 'catracas', unnest(generate_series(TIMESTAMP '2026-03-16 00:00:00',
           TIMESTAMP '2026-04-12 00:00:00', INTERVAL 1 DAY)), 'day'
), present AS (
    SELECT DISTINCT 'gps_onibus' AS fonte,
           try_cast(regexp_extract(_file, 'ano=(\d{4})/', 1) || '-' || regexp_extract(_file, 'mes=(\d{2})/', 1)
                    || '-' || regexp_extract(_file, 'dia=(\d{2})/', 1) || ' '
                    || regexp_extract(_file, 'hora=(\d{2})/', 1) || ':00:00' AS TIMESTAMP) AS partition_start
    FROM bus_positions
    UNION
    SELECT DISTINCT 'catracas',
           try_cast(regexp_extract(_file, 'ano=(\d{4})/', 1) || '-' || regexp_extract(_file, 'mes=(\d{2})/', 1)
                    || '-' || regexp_extract(_file, 'dia=(\d{2})/', 1) || ' 00:00:00' AS TIMESTAMP)
    FROM turnstile_taps
)
SELECT e.fonte, e.partition_start, e.grain
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.fonte = e.fonte AND p.partition_start = e.partition_start)
