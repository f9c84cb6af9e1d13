-- Card trips' tips over fares per UTC hour.
SELECT CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(tip_amount) AS DOUBLE) / CAST(SUM(fare_amount) AS DOUBLE) AS tip_rate
FROM taxi_trips
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY 1
