-- Trips per (pickup cell, dropoff cell), both ends inside the city box.
SELECT CAST(round(CAST(pickup_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS pickup_lon_grid, CAST(round(CAST(pickup_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS pickup_lat_grid,
       CAST(round(CAST(dropoff_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS dropoff_lon_grid, CAST(round(CAST(dropoff_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS dropoff_lat_grid,
       CAST(COUNT(*) AS BIGINT) AS trips
FROM taxi_trips
WHERE pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85 AND dropoff_longitude BETWEEN -74.05 AND -73.75 AND dropoff_latitude BETWEEN 40.63 AND 40.85
GROUP BY 1, 2, 3, 4
