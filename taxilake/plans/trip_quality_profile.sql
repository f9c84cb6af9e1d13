-- Suspect records per UTC pickup month.
WITH distinct_rows AS (
  SELECT *, COUNT(*) AS c FROM taxi_trips GROUP BY ALL
)
SELECT strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m') AS month,
       CAST(SUM(c) AS BIGINT) AS trips,
       CAST(SUM(CASE WHEN tpep_dropoff_datetime IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_dropoff,
       CAST(SUM(CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN c ELSE 0 END) AS BIGINT) AS nonpositive_duration,
       CAST(SUM(CASE WHEN pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85 THEN 0 ELSE c END) AS BIGINT) AS outside_box,
       CAST(SUM(CASE WHEN pickup_longitude = 0 AND pickup_latitude = 0 THEN c ELSE 0 END) AS BIGINT) AS zero_position,
       CAST(SUM(CASE WHEN tip_amount < 0 THEN c ELSE 0 END) AS BIGINT) AS negative_tip,
       CAST(SUM(CASE WHEN tip_amount IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_tip,
       CAST(SUM(c - 1) AS BIGINT) AS extra_copies
FROM distinct_rows
GROUP BY 1
