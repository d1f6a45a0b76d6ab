-- Envelope records of the readable air_current documents.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, start_date, body
  FROM landed WHERE source = 'air_current' AND status = 200 AND body IS NOT NULL AND json_valid(body)
)
SELECT location_id, run_stamp, start_date, 'air_current_' || run_stamp || '.json' AS file_name,
       CAST(json_extract(body, '$.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(body, '$.longitude') AS DOUBLE) AS longitude,
       CAST(json_extract(body, '$.utc_offset_seconds') AS INTEGER) AS utc_offset_seconds,
       json_extract_string(body, '$.timezone') AS timezone,
       CAST(json_extract(body, '$.elevation') AS DOUBLE) AS elevation
FROM docs
