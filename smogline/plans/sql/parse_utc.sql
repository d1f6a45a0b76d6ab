-- Reading-time texts of current and station documents with their UTC instants.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) source, run_stamp, location_id, body
  FROM landed WHERE source IN ('air_current', 'weather_current', 'station') AND status = 200
   AND body IS NOT NULL AND json_valid(body)
), texts AS (
  SELECT source, run_stamp, location_id,
         CASE source WHEN 'air_current' THEN json_extract_string(body, '$.current.time')
                     WHEN 'weather_current' THEN json_extract_string(body, '$.current_weather.time')
                     ELSE json_extract_string(body, '$.data.time.iso') END AS text
  FROM docs
)
SELECT source, run_stamp, location_id, text, CASE WHEN regexp_matches(text, '(Z|[+-]\d\d(:?\d\d)?)$') THEN CAST(CAST(text AS TIMESTAMPTZ) AS TIMESTAMP) ELSE TRY_CAST(text AS TIMESTAMP) END AS instant
FROM texts WHERE text IS NOT NULL
