-- One row per day of every readable weather history document.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'weather_history' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), blocks AS (
  SELECT location_id, run_stamp, from_json(json_extract(body, '$.daily'),
    '{"time":["VARCHAR"],"temperature_2m_max":["DOUBLE"],"temperature_2m_min":["DOUBLE"],"precipitation_sum":["DOUBLE"]}') AS d
  FROM docs
)
SELECT location_id, run_stamp, CAST(unnest(d.time) AS DATE) AS date, unnest(d.temperature_2m_max) AS temp_max,
       unnest(d.temperature_2m_min) AS temp_min, unnest(d.precipitation_sum) AS precipitation
FROM blocks
