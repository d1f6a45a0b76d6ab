-- Brute-force nearest weather reading within six hours for every current air reading.
WITH air_docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'air_current' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), air AS (
  SELECT location_id, run_stamp,
         CAST(json_extract_string(body, '$.current.time') AS TIMESTAMP) AS ts,
         CAST(json_extract(body, '$.current.pm2_5') AS DOUBLE) AS pm25,
         CAST(json_extract(body, '$.current.pm10') AS DOUBLE) AS pm10,
         CAST(json_extract(body, '$.current.carbon_monoxide') AS DOUBLE) AS co,
         CAST(json_extract(body, '$.current.nitrogen_dioxide') AS DOUBLE) AS no2,
         CAST(json_extract(body, '$.current.ozone') AS DOUBLE) AS o3,
         CAST(json_extract(body, '$.current.sulphur_dioxide') AS DOUBLE) AS so2,
         CAST(trunc(CAST(json_extract(body, '$.current.european_aqi') AS DOUBLE)) AS BIGINT) AS aqi_eu
  FROM air_docs
), weather_docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'weather_current' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), weather AS (
  SELECT location_id, run_stamp AS w_run,
         CAST(json_extract_string(body, '$.current_weather.time') AS TIMESTAMP) AS wt,
         CAST(json_extract(body, '$.current_weather.temperature') AS DOUBLE) AS temperature,
         CAST(json_extract(body, '$.current_weather.windspeed') AS DOUBLE) AS windspeed,
         CAST(trunc(CAST(json_extract(body, '$.current_weather.winddirection') AS DOUBLE)) AS BIGINT) AS winddirection,
         CAST(trunc(CAST(json_extract(body, '$.current_weather.weathercode') AS DOUBLE)) AS BIGINT) AS weathercode
  FROM weather_docs
), candidates AS (
  SELECT a.location_id, a.run_stamp, w.*, CASE WHEN w.wt <= a.ts THEN 0 ELSE 1 END AS dir,
         abs(epoch_us(w.wt) - epoch_us(a.ts)) AS gap
  FROM air a JOIN weather w ON a.location_id = w.location_id
   AND w.wt BETWEEN a.ts - INTERVAL 6 HOUR AND a.ts + INTERVAL 6 HOUR
), best AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY location_id, run_stamp
                             ORDER BY gap, dir, CASE WHEN dir = 0 THEN w_run END DESC,
                                      CASE WHEN dir = 1 THEN w_run END ASC) = 1
)
SELECT a.location_id, a.run_stamp, a.ts AS "timestamp", a.pm25, a.pm10, a.co, a.no2, a.o3, a.so2, a.aqi_eu,
       b.temperature, b.windspeed, b.winddirection, b.weathercode
FROM air a LEFT JOIN best b ON a.location_id = b.location_id AND a.run_stamp = b.run_stamp
