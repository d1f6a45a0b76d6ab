-- Rows landed more than an hour after their run started, per source and UTC run day.
WITH rows AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) source, run_stamp, landed_at
  FROM landed
), delays AS (
  SELECT source,
         CAST(strptime(run_stamp, '%Y-%m-%d_%H-%M') AS DATE) AS run_day,
         CAST(floor((epoch_us(landed_at) - epoch_us(strptime(run_stamp, '%Y-%m-%d_%H-%M'))) / 1000000.0) AS BIGINT) AS delay
  FROM rows
)
SELECT source, run_day,
       count(*) FILTER (WHERE delay > 3600) AS late_rows,
       count(*) AS rows,
       max(delay) AS max_delay_s
FROM delays
GROUP BY source, run_day
HAVING count(*) FILTER (WHERE delay > 3600) > 0
