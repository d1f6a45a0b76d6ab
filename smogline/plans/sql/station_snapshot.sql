-- City, UTC instant, index and index values per readable station document.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'station' AND status = 200 AND body IS NOT NULL AND json_valid(body)
)
SELECT location_id, run_stamp, json_extract_string(body, '$.data.city.name') AS city, CASE WHEN regexp_matches(json_extract_string(body, '$.data.time.iso'), '(Z|[+-]\d\d(:?\d\d)?)$') THEN CAST(CAST(json_extract_string(body, '$.data.time.iso') AS TIMESTAMPTZ) AS TIMESTAMP) ELSE CAST(json_extract_string(body, '$.data.time.iso') AS TIMESTAMP) END AS "timestamp",
       CAST(trunc(TRY_CAST(json_extract_string(body, '$.data.aqi') AS DOUBLE)) AS BIGINT) AS aqi,
       TRY_CAST(json_extract_string(body, '$.data.iaqi.pm25.v') AS DOUBLE) AS pm25, TRY_CAST(json_extract_string(body, '$.data.iaqi.pm10.v') AS DOUBLE) AS pm10, TRY_CAST(json_extract_string(body, '$.data.iaqi.no2.v') AS DOUBLE) AS no2, TRY_CAST(json_extract_string(body, '$.data.iaqi.o3.v') AS DOUBLE) AS o3, TRY_CAST(json_extract_string(body, '$.data.iaqi.so2.v') AS DOUBLE) AS so2, TRY_CAST(json_extract_string(body, '$.data.iaqi.co.v') AS DOUBLE) AS co
FROM docs
