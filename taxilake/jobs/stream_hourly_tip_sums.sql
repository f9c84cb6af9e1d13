-- Trips and exact tip sums per whole UTC pickup hour.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', tpep_pickup_datetime))) AS window_start,
       CAST(COUNT(*) AS BIGINT) AS trip_count, CAST(SUM(tip_amount) AS DECIMAL(38,2)) AS tip_sum
FROM taxi_trips GROUP BY 1
