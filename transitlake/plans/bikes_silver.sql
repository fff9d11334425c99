-- uses: bikes_tagged
SELECT bike_id, station_id, status, lat, lon, battery_pct, lock_status, inst AS "timestamp",
       CAST(NULL AS TIMESTAMP) AS _processed_at, 'bronze/bikes_iot' AS _source, CAST(inst AS DATE) AS data
FROM bikes_tagged WHERE reject_reason IS NULL
