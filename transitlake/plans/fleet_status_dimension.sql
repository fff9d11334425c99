-- uses: trips_upsert_silver
SELECT v.vehicle_id, v.tipo, v.capacidade, v.linha_principal, l.ultima_viagem,
       CASE WHEN l.ultima_viagem BETWEEN DATE '2026-04-06' AND DATE '2026-04-12' THEN 'ativo'
            ELSE 'inativo' END AS status
FROM vehicles v
LEFT JOIN (SELECT vehicle_id, max(trip_date) AS ultima_viagem FROM trips_upsert_silver
           WHERE trip_date <= DATE '2026-04-12' GROUP BY vehicle_id) l ON l.vehicle_id = v.vehicle_id
