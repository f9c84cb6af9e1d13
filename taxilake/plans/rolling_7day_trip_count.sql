-- Trips per UTC pickup date and over the seven days ending on it.
WITH daily AS (
  SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS trip_date, CAST(COUNT(*) AS BIGINT) AS trip_count
  FROM taxi_trips GROUP BY 1
)
SELECT a.trip_date, a.trip_count, CAST(SUM(b.trip_count) AS BIGINT) AS trips_7d
FROM daily a JOIN daily b ON b.trip_date BETWEEN a.trip_date - 6 AND a.trip_date
GROUP BY 1, 2
