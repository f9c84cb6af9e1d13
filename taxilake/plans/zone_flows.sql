-- Trips from zone to zone with median minutes and summed totals.
WITH placed AS (
  SELECT p.zone_id AS pz, d.zone_id AS dz, t.total_amount,
         CASE WHEN t.tpep_dropoff_datetime > t.tpep_pickup_datetime
              THEN (epoch_us(t.tpep_dropoff_datetime) - epoch_us(t.tpep_pickup_datetime)) / 60000000.0 END AS minutes
  FROM taxi_trips t
  LEFT JOIN zone_cells p ON p.lon_grid = CAST(round(TRY_CAST(t.pickup_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3))
    AND p.lat_grid = CAST(round(TRY_CAST(t.pickup_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3))
  LEFT JOIN zone_cells d ON d.lon_grid = CAST(round(TRY_CAST(t.dropoff_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3))
    AND d.lat_grid = CAST(round(TRY_CAST(t.dropoff_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)))
SELECT pz AS pickup_zone_id, dz AS dropoff_zone_id, any_value(a.borough) AS pickup_borough,
       any_value(a.zone_name) AS pickup_zone, any_value(b.borough) AS dropoff_borough,
       any_value(b.zone_name) AS dropoff_zone, CAST(COUNT(*) AS BIGINT) AS trips,
       median(minutes) AS median_minutes, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sum
FROM placed LEFT JOIN taxi_zones a ON a.zone_id = pz LEFT JOIN taxi_zones b ON b.zone_id = dz
GROUP BY pz, dz
