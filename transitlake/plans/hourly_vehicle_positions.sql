-- uses: gps_staging
SELECT vehicle_id, event_date, CAST(hour(event_ts) AS INTEGER) AS hora,
       avg(lat) AS lat_media, avg(lon) AS lon_media, count(*) AS leituras
FROM gps_staging
GROUP BY vehicle_id, event_date, hour(event_ts)
