-- One reading row per readable current air document.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed
  WHERE source = 'air_current' AND status = 200 AND body IS NOT NULL AND json_valid(body)
)
SELECT location_id, run_stamp,
       CAST(json_extract_string(body, '$.current.time') AS TIMESTAMP) AS "timestamp",
       CAST(json_extract(body, '$.current.pm2_5') AS DOUBLE) AS pm25,
       CAST(json_extract(body, '$.current.pm10') AS DOUBLE) AS pm10,
       CAST(json_extract(body, '$.current.carbon_monoxide') AS DOUBLE) AS co,
       CAST(json_extract(body, '$.current.nitrogen_dioxide') AS DOUBLE) AS no2,
       CAST(json_extract(body, '$.current.ozone') AS DOUBLE) AS o3,
       CAST(json_extract(body, '$.current.sulphur_dioxide') AS DOUBLE) AS so2,
       CAST(trunc(CAST(json_extract(body, '$.current.european_aqi') AS DOUBLE)) AS BIGINT) AS aqi_eu
FROM docs
