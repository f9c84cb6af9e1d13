-- Pickups per 0.001-degree cell inside the city box, busiest first.
SELECT CAST(round(CAST(pickup_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS lon_grid, CAST(round(CAST(pickup_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS lat_grid,
       CAST(COUNT(*) AS BIGINT) AS taxi_count
FROM taxi_trips
WHERE pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85
GROUP BY 1, 2
