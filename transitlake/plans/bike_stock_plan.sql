-- uses: bike_trips
SELECT m.station_id, m.data, greatest(max(saldo), 0)::BIGINT AS bicicletas_necessarias,
       greatest(-min(saldo), 0)::BIGINT AS vagas_necessarias, any_value(s.docks) AS docas,
       greatest(max(saldo), 0) + greatest(-min(saldo), 0) > any_value(s.docks) AS reposicao_no_dia
FROM (
    -- Rows of one instant are peers, so each sees the balance after all of them.
    SELECT *, sum(mudanca) OVER (PARTITION BY station_id, data ORDER BY instante) AS saldo
    FROM (
        SELECT station_id, instante, mudanca, CAST(instante - INTERVAL 3 HOUR AS DATE) AS data
        FROM (
            SELECT estacao_origem AS station_id, inicio_ts AS instante, 1 AS mudanca FROM bike_trips
            UNION ALL
            SELECT estacao_destino, fim_ts, -1 FROM bike_trips)
        WHERE station_id IS NOT NULL AND instante IS NOT NULL)) m
LEFT JOIN stops s ON s.stop_id = m.station_id
GROUP BY m.station_id, m.data
