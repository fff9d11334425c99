-- uses: taps_tagged
SELECT event_id, gate_id, station_id, direction, card_type, card_hash, fare_paid, "timestamp",
       schema_version, _file, _pos, reject_reason AS _reject_reason
FROM taps_tagged WHERE reject_reason IS NOT NULL
