-- Per source and UTC hour of run: requests, mean and worst landing delay, rows over an hour late.
WITH rows AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) source, run_stamp, landed_at
  FROM landed
), delays AS (
  SELECT source, CAST(substr(run_stamp, 12, 2) AS INTEGER) AS run_hour,
         CAST(floor((epoch_us(landed_at) - epoch_us(strptime(run_stamp, '%Y-%m-%d_%H-%M'))) / 1000000.0) AS BIGINT) AS delay
  FROM rows
)
SELECT source, run_hour, count(*) AS requests, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 3600) AS late_rows
FROM delays GROUP BY source, run_hour
