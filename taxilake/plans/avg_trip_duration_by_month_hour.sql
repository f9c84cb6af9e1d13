-- Exact mean duration in whole minutes per UTC month and hour, halves up.
WITH kept AS (
  SELECT strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m') AS month, CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
         CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS HUGEINT) AS micros
  FROM taxi_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT month, pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST((SUM(micros) + 30000000 * COUNT(*)) // (60000000 * COUNT(*)) AS BIGINT) AS avg_trip_duration_minutes
FROM kept
GROUP BY 1, 2
