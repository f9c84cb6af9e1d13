-- Exact mean duration in whole minutes per UTC pickup hour, halves up.
WITH kept AS (
  SELECT CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
         CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS HUGEINT) AS micros
  FROM taxi_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT pickup_hour,
       CAST((SUM(micros) + 30000000 * COUNT(*)) // (60000000 * COUNT(*)) AS BIGINT) AS avg_trip_duration_minutes
FROM kept
GROUP BY 1
ORDER BY 1
