-- Trips and summed finite distance per UTC month and vendor.
SELECT strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m') AS month, vendorid, CAST(COUNT(*) AS BIGINT) AS trip_count,
       SUM(CASE WHEN isfinite(trip_distance) THEN trip_distance END) AS distance_sum
FROM taxi_trips
GROUP BY 1, 2
