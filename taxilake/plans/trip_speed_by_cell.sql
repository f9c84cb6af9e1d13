-- Median speed per UTC hour and pickup cell inside the city box.
SELECT CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
       CAST(round(TRY_CAST(pickup_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS lon_grid,
       CAST(round(TRY_CAST(pickup_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS lat_grid,
       CAST(COUNT(*) AS BIGINT) AS trips,
       median(trip_distance / ((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000.0))
         AS median_mph
FROM taxi_trips
WHERE pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85
  AND tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance > 0 AND isfinite(trip_distance)
GROUP BY 1, 2, 3
