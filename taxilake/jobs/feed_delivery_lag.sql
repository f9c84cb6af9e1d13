-- Days from the first day after each monthly file's month to its UTC arrival date.
WITH monthly AS (
  SELECT *, regexp_extract(regexp_extract(path, '[^/]*$'), 'yellow_tripdata_([0-9]{4}-[0-9]{2})_', 1) AS file_month
  FROM feed_files
  WHERE lower(path) LIKE '%.csv'
)
SELECT file_id, drop_dir, archive, path, file_month, arrived_at,
       CAST(date_diff('day', CAST(strptime(file_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS DATE),
                      CAST(timezone('UTC', arrived_at) AS DATE)) AS INTEGER) AS lag_days
FROM monthly
WHERE file_month <> ''
