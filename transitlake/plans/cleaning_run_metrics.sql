-- uses: gps_tagged, taps_tagged
SELECT 'gps_onibus' AS fonte, count(DISTINCT _file) AS arquivos, count(*) AS lidas,
       count(*) FILTER (WHERE reject_reason = 'missing_required') AS rejeitadas_nulos,
       count(*) FILTER (WHERE reject_reason = 'bad_timestamp') AS rejeitadas_tempo,
       count(*) FILTER (WHERE reject_reason = 'duplicate') AS rejeitadas_dedup,
       count(*) FILTER (WHERE reject_reason = 'bad_coordinates') AS rejeitadas_coordenadas,
       CAST(0 AS BIGINT) AS rejeitadas_direcao, CAST(0 AS BIGINT) AS rejeitadas_tarifa,
       count(*) FILTER (WHERE (reject_reason IS NULL OR reject_reason = 'bad_coordinates')
                        AND speed_kmh > 120) AS outliers,
       count(*) FILTER (WHERE reject_reason IS NULL) AS escritas,
       CAST(NULL AS DOUBLE) AS duracao_s
FROM gps_tagged
UNION ALL
SELECT 'catracas', count(DISTINCT _file), count(*),
       count(*) FILTER (WHERE reject_reason = 'missing_required'),
       count(*) FILTER (WHERE reject_reason = 'bad_timestamp'),
       count(*) FILTER (WHERE reject_reason = 'duplicate'),
       CAST(0 AS BIGINT),
       count(*) FILTER (WHERE reject_reason = 'bad_direction'),
       count(*) FILTER (WHERE reject_reason = 'bad_fare'),
       CAST(0 AS BIGINT),
       count(*) FILTER (WHERE reject_reason IS NULL),
       CAST(NULL AS DOUBLE)
FROM taps_tagged
