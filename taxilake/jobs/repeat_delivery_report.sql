-- Deliveries of CSV files that came more than once with the same lines.
WITH files AS (
  SELECT f.file_id, regexp_extract(path, '[^/]*$') AS file_name, drop_dir, archive, arrived_at,
         (SELECT COALESCE(list({'no': line_no, 'line': line} ORDER BY line_no), [])
          FROM feed_lines l WHERE l.file_id = f.file_id) AS lines
  FROM feed_files f WHERE lower(path) LIKE '%.csv'),
counted AS (
  SELECT *, COUNT(*) OVER same AS deliveries,
         row_number() OVER (PARTITION BY file_name, lines ORDER BY arrived_at, file_id) AS delivery_no
  FROM files WINDOW same AS (PARTITION BY file_name, lines))
SELECT file_id, file_name, drop_dir, archive, arrived_at, CAST(delivery_no AS INTEGER) AS delivery_no,
       CAST(deliveries AS INTEGER) AS deliveries,
       CAST(len([x FOR x IN lines IF x.no > 1]) AS BIGINT) AS data_lines
FROM counted WHERE deliveries > 1
