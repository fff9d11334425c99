-- uses: taps_staging
WITH ordered AS (
    SELECT card_hash, event_ts, station_id, direction,
           lead(event_ts) OVER w AS next_ts, lead(station_id) OVER w AS next_station,
           lead(direction) OVER w AS next_direction
    FROM taps_staging
    WINDOW w AS (PARTITION BY card_hash ORDER BY event_ts, event_id)
), journeys AS (
    SELECT CAST(event_ts AS DATE) AS data, station_id AS estacao_origem, next_station AS estacao_destino,
           (epoch_us(next_ts) - epoch_us(event_ts)) / 60000000.0 AS minutes
    FROM ordered
    WHERE direction = 'ENTRY' AND next_direction = 'EXIT' AND next_station <> station_id
      AND (epoch_us(next_ts) - epoch_us(event_ts)) / 60000000.0 <= 120
)
SELECT data, estacao_origem, estacao_destino, count(*) AS viagens, avg(minutes) AS duracao_media_min
FROM journeys
GROUP BY data, estacao_origem, estacao_destino
