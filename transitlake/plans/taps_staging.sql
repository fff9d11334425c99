-- uses: taps_silver
SELECT event_id, gate_id, station_id, direction, card_type, card_hash,
       CAST(fare_paid AS DECIMAL(6,2)) AS fare_paid, "timestamp" AS event_ts,
       CAST("timestamp" AS DATE) AS event_date, _processed_at, _source
FROM taps_silver
WHERE event_id IS NOT NULL AND station_id IS NOT NULL AND card_hash IS NOT NULL
  AND direction IN ('ENTRY', 'EXIT')
