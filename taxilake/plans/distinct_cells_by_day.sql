-- Distinct in-box pickup cells per UTC pickup date.
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS trip_date,
       CAST(COUNT(DISTINCT (CAST(round(CAST(pickup_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)),
                            CAST(round(CAST(pickup_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)))) AS DOUBLE) AS distinct_cells
FROM taxi_trips
WHERE pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85
GROUP BY 1
