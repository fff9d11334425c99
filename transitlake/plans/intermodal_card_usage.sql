-- uses: trips_upsert_silver
SELECT trip_date, CAST(modos AS INTEGER) AS modos, count(*) AS cartoes
FROM (SELECT trip_date, card_hash, count(DISTINCT modal) AS modos
      FROM trips_upsert_silver WHERE card_hash IS NOT NULL GROUP BY trip_date, card_hash) c
GROUP BY trip_date, modos
