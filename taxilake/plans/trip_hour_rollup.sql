-- Unrounded sums per UTC pickup date and hour.
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS trip_date, CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
       CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(SUM(tip_amount) AS DECIMAL(38,2)) AS tip_sum,
       CAST(COUNT(tip_amount) AS BIGINT) AS tip_rows,
       CAST(COUNT(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime) AS BIGINT) AS duration_rows,
       CAST(SUM(CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS HUGEINT))
            FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime) AS DECIMAL(38,0)) AS duration_micros
FROM taxi_trips
GROUP BY 1, 2
