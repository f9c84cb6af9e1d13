-- The trip table with every trip twice, and the views as computed over each trip once.
WITH trips AS (
  SELECT *, timezone('UTC', tpep_pickup_datetime) AS pickup FROM taxi_trips
), minutes AS (
  SELECT CAST((SUM(CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS HUGEINT)) + 30000000 * COUNT(*))
              // (60000000 * COUNT(*)) AS BIGINT) AS figure
  FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime GROUP BY hour(pickup)
), months AS (
  SELECT round(SUM(tip_amount)) AS figure FROM trips GROUP BY year(pickup), month(pickup), hour(pickup)
), quarters AS (
  SELECT round(SUM(tip_amount)) AS figure FROM trips GROUP BY year(pickup), quarter(pickup), hour(pickup)
), cells AS (
  SELECT COUNT(*) AS figure FROM trips
  WHERE pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85
  GROUP BY round(CAST(pickup_longitude AS DECIMAL(16,13)), 3), round(CAST(pickup_latitude AS DECIMAL(16,13)), 3)
), days AS (
  SELECT COUNT(*) AS figure FROM trips GROUP BY CAST(pickup AS DATE)
)
SELECT 'taxi_trips' AS table_name, 2 * COUNT(*) AS row_count, CAST(2 * COUNT(*) AS DECIMAL(38,0)) AS control_total FROM trips
UNION ALL SELECT 'mv_avg_trip_duration_by_hour', COUNT(*), CAST(SUM(figure) AS DECIMAL(38,0)) FROM minutes
UNION ALL SELECT 'mv_tips_mom_change', COUNT(*), CAST(SUM(figure) AS DECIMAL(38,0)) FROM months
UNION ALL SELECT 'mv_tips_qoq_change', COUNT(*), CAST(SUM(figure) AS DECIMAL(38,0)) FROM quarters
UNION ALL SELECT 'mv_taxi_density', COUNT(*), CAST(SUM(figure) AS DECIMAL(38,0)) FROM cells
UNION ALL SELECT 'mv_trips_by_day', COUNT(*), CAST(SUM(figure) AS DECIMAL(38,0)) FROM days
