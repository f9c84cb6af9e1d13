-- Trips and share per UTC month and payment type.
WITH counts AS (
  SELECT strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m') AS month, payment_type, CAST(COUNT(*) AS BIGINT) AS trip_count
  FROM taxi_trips GROUP BY 1, 2
)
SELECT month, payment_type, trip_count,
       CAST(trip_count AS DOUBLE) / SUM(trip_count) OVER (PARTITION BY month) AS share
FROM counts
