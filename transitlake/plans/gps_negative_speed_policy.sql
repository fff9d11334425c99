-- uses: gps_silver
SELECT *, speed_kmh < 0 AS negative_speed FROM gps_silver
