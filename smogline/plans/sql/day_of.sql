-- Calendar day and midnight of each current air reading's wall clock.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'air_current' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), t AS (
  SELECT location_id, run_stamp, TRY_CAST(json_extract_string(body, '$.current.time') AS TIMESTAMP) AS ts FROM docs
)
SELECT location_id, run_stamp, CAST(ts AS DATE) AS day, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS midnight
FROM t WHERE ts IS NOT NULL
