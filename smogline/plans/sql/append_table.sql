-- The warehouse table after appending the snapshot rows (city and aqi null).
WITH snapshot AS (
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) source, location_id, run_stamp, start_date, body
  FROM landed WHERE source IN ('air_current', 'weather_current') AND status = 200 AND body IS NOT NULL
), latest AS (
  SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY source, location_id ORDER BY run_stamp DESC, start_date DESC) = 1
), air AS (
  SELECT location_id,
         CAST(json_extract_string(body, '$.current.time') AS TIMESTAMP) AS ts,
         CAST(json_extract(body, '$.current.pm2_5') AS DOUBLE) AS pm25,
         CAST(json_extract(body, '$.current.pm10') AS DOUBLE) AS pm10,
         CAST(json_extract(body, '$.current.carbon_monoxide') AS DOUBLE) AS co,
         CAST(json_extract(body, '$.current.nitrogen_dioxide') AS DOUBLE) AS no2,
         CAST(json_extract(body, '$.current.ozone') AS DOUBLE) AS o3,
         CAST(json_extract(body, '$.current.sulphur_dioxide') AS DOUBLE) AS so2,
         CAST(trunc(CAST(json_extract(body, '$.current.european_aqi') AS DOUBLE)) AS BIGINT) AS aqi_eu
  FROM latest WHERE source = 'air_current'
), weather AS (
  SELECT location_id,
         CAST(json_extract_string(body, '$.current_weather.time') AS TIMESTAMP) AS wt,
         CAST(json_extract(body, '$.current_weather.temperature') AS DOUBLE) AS temperature,
         CAST(json_extract(body, '$.current_weather.windspeed') AS DOUBLE) AS windspeed,
         CAST(trunc(CAST(json_extract(body, '$.current_weather.winddirection') AS DOUBLE)) AS BIGINT) AS winddirection,
         CAST(trunc(CAST(json_extract(body, '$.current_weather.weathercode') AS DOUBLE)) AS BIGINT) AS weathercode
  FROM latest WHERE source = 'weather_current'
)
SELECT a.location_id, a.ts AS "timestamp", a.pm25, a.pm10, a.co, a.no2, a.o3, a.so2, a.aqi_eu,
       CASE WHEN abs(epoch_us(w.wt) - epoch_us(a.ts)) <= 21600000000 THEN w.temperature END AS temperature,
       CASE WHEN abs(epoch_us(w.wt) - epoch_us(a.ts)) <= 21600000000 THEN w.windspeed END AS windspeed,
       CASE WHEN abs(epoch_us(w.wt) - epoch_us(a.ts)) <= 21600000000 THEN w.winddirection END AS winddirection,
       CASE WHEN abs(epoch_us(w.wt) - epoch_us(a.ts)) <= 21600000000 THEN w.weathercode END AS weathercode
FROM air a LEFT JOIN weather w ON a.location_id = w.location_id
)
SELECT location_id, "timestamp", pm25, pm10, co, no2, o3, so2, aqi_eu, temperature, windspeed, winddirection,
       weathercode, city, aqi
FROM snapshot_log
UNION ALL
SELECT location_id, "timestamp", pm25, pm10, co, no2, o3, so2, aqi_eu, temperature, windspeed, winddirection,
       weathercode, NULL AS city, NULL AS aqi
FROM snapshot
