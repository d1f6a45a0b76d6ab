-- Requests landed more than once and whether all copies are identical.
WITH variants AS (
  SELECT source, run_stamp, location_id, start_date, end_date, url, status, error, body, landed_at, count(*) AS n
  FROM landed
  GROUP BY ALL
)
SELECT source, run_stamp, location_id, start_date, sum(n)::BIGINT AS copies, count(*) = 1 AS identical
FROM variants
GROUP BY source, run_stamp, location_id, start_date
HAVING sum(n) > 1
