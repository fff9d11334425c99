-- uses: taps_tagged
SELECT event_id, gate_id, station_id, direction, card_type, card_hash, fare_paid, inst AS "timestamp",
       schema_version, CAST(NULL AS TIMESTAMP) AS _processed_at, 'bronze/catracas' AS _source,
       CAST(inst AS DATE) AS data
FROM taps_tagged WHERE reject_reason IS NULL
