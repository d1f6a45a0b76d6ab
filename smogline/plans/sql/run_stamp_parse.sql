-- Run time and file name of every distinct source and run stamp.
SELECT DISTINCT source, run_stamp,
       strptime(run_stamp, '%Y-%m-%d_%H-%M') AS run_time,
       source || '_' || run_stamp || '.json' AS file_name
FROM landed
