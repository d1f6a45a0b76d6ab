-- Distinct warehouse rows with their number of copies.
SELECT location_id, "timestamp", pm25, pm10, co, no2, o3, so2, aqi_eu, temperature, windspeed,
       winddirection, weathercode, city, aqi, count(*) AS copies
FROM snapshot_log
GROUP BY ALL
