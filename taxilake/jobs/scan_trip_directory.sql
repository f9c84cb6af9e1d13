-- Loose files directly in their folder named *.csv (case-sensitive).
SELECT drop_dir, path, file_id,
       CAST(row_number() OVER (PARTITION BY drop_dir ORDER BY path) AS INTEGER) AS name_rank
FROM feed_files
WHERE archive IS NULL AND path NOT LIKE '%/%' AND path LIKE '%.csv' AND path NOT LIKE '.%'
