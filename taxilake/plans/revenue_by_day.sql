-- Exact money sums per UTC pickup date.
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS trip_date, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(fare_amount) AS DECIMAL(38,2)) AS fare_sum,
       CAST(SUM(tip_amount) AS DECIMAL(38,2)) AS tip_sum,
       CAST(SUM(tolls_amount) AS DECIMAL(38,2)) AS tolls_sum,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sum
FROM taxi_trips
GROUP BY 1
