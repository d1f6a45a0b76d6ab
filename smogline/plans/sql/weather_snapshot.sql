-- One reading row per readable current weather document.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed
  WHERE source = 'weather_current' AND status = 200 AND body IS NOT NULL AND json_valid(body)
)
SELECT location_id, run_stamp,
       CAST(json_extract_string(body, '$.current_weather.time') AS TIMESTAMP) AS "timestamp",
       CAST(json_extract(body, '$.current_weather.temperature') AS DOUBLE) AS temperature,
       CAST(json_extract(body, '$.current_weather.windspeed') AS DOUBLE) AS windspeed,
       CAST(trunc(CAST(json_extract(body, '$.current_weather.winddirection') AS DOUBLE)) AS BIGINT) AS winddirection,
       CAST(trunc(CAST(json_extract(body, '$.current_weather.weathercode') AS DOUBLE)) AS BIGINT) AS weathercode
FROM docs
