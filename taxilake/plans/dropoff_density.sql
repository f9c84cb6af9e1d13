-- Dropoffs per cell inside the city box.
SELECT CAST(round(CAST(dropoff_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS lon_grid, CAST(round(CAST(dropoff_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS lat_grid,
       CAST(COUNT(*) AS BIGINT) AS taxi_count
FROM taxi_trips
WHERE dropoff_longitude BETWEEN -74.05 AND -73.75 AND dropoff_latitude BETWEEN 40.63 AND 40.85
GROUP BY 1, 2
