-- Requests whose attempt of the greatest run stamp failed, with their failed attempts.
WITH rows AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date)
         source, run_stamp, location_id, start_date, end_date, status, error, landed_at,
         (status IS NULL OR status <> 200 OR body IS NULL OR NOT json_valid(body)) AS failed
  FROM landed
), last_run AS (
  SELECT source, location_id, start_date, end_date, max(run_stamp) AS last_stamp, sum(failed::INT) AS failures
  FROM rows GROUP BY ALL
), last_rows AS (
  SELECT r.*, l.failures FROM rows r JOIN last_run l
    ON r.source = l.source AND r.location_id = l.location_id AND r.start_date = l.start_date
   AND r.end_date = l.end_date AND r.run_stamp = l.last_stamp
)
SELECT source, location_id, start_date, end_date,
       max(run_stamp) AS last_stamp,
       arg_max(status, landed_at) AS last_status,
       arg_max(error, landed_at) AS last_error,
       max(failures)::BIGINT AS failures
FROM last_rows
GROUP BY source, location_id, start_date, end_date
HAVING bool_or(failed)
