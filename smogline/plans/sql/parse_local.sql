-- Every hourly time text of air history documents as a wall-clock timestamp.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, start_date, body
  FROM landed WHERE source = 'air_history' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), times AS (
  SELECT run_stamp, location_id, start_date, CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS tt FROM docs
)
SELECT run_stamp, location_id, start_date, CAST(generate_subscripts(tt, 1) - 1 AS INTEGER) AS pos,
       TRY_CAST(unnest(tt) AS TIMESTAMP) AS local
FROM times
