-- Busiest UTC hour of each pickup date, earliest on ties.
WITH hourly AS (
  SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS trip_date, CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS h, CAST(COUNT(*) AS BIGINT) AS c
  FROM taxi_trips GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_date ORDER BY c DESC, h) AS r,
         SUM(c) OVER (PARTITION BY trip_date) AS day_trips
  FROM hourly
)
SELECT trip_date, h AS peak_hour, c AS peak_trips, CAST(day_trips AS BIGINT) AS day_trips
FROM ranked WHERE r = 1
