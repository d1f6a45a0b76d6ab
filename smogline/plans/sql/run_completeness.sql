-- Per history source, location and run: planned, landed and usable chunks.
WITH hist AS (
  SELECT source, chunk_days FROM feeds WHERE range_kind = 'history'
), chunks AS (
  SELECT l.source, l.run_stamp, l.location_id, l.start_date,
         bool_or(l.status = 200 AND l.body IS NOT NULL AND json_valid(l.body)) AS ok
  FROM landed l JOIN hist h ON l.source = h.source
  GROUP BY 1, 2, 3, 4
), runs AS (
  SELECT source, run_stamp, location_id, count(*) AS landed_chunks, count(*) FILTER (WHERE ok) AS usable_chunks
  FROM chunks GROUP BY 1, 2, 3
)
SELECT r.source, r.location_id, r.run_stamp,
       CAST(ceil((date_diff('day', DATE '2024-01-01', CAST(substr(r.run_stamp, 1, 10) AS DATE)) + 1) / h.chunk_days) AS BIGINT) AS planned_chunks,
       r.landed_chunks, r.usable_chunks,
       r.usable_chunks >= CAST(ceil((date_diff('day', DATE '2024-01-01', CAST(substr(r.run_stamp, 1, 10) AS DATE)) + 1) / h.chunk_days) AS BIGINT) AS complete
FROM runs r JOIN hist h ON r.source = h.source
