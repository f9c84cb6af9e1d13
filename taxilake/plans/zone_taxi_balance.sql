-- Pickups and dropoffs per zone and UTC hour of day.
WITH ends AS (
  SELECT CAST(round(TRY_CAST(pickup_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS lon, CAST(round(TRY_CAST(pickup_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)) AS lat,
         hour(timezone('UTC', tpep_pickup_datetime)) AS h, 1 AS up, 0 AS off FROM taxi_trips
  UNION ALL
  SELECT CAST(round(TRY_CAST(dropoff_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)), CAST(round(TRY_CAST(dropoff_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3)),
         hour(timezone('UTC', tpep_dropoff_datetime)), 0, 1 FROM taxi_trips),
busy AS (SELECT zone_id, h, SUM(up) AS up, SUM(off) AS off
         FROM ends JOIN zone_cells ON lon_grid = lon AND lat_grid = lat GROUP BY ALL)
SELECT z.zone_id, CAST(r.h AS INTEGER) AS hour_of_day, borough, zone_name,
       CAST(COALESCE(up, 0) AS BIGINT) AS pickups, CAST(COALESCE(off, 0) AS BIGINT) AS dropoffs,
       CAST(COALESCE(off, 0) - COALESCE(up, 0) AS BIGINT) AS balance
FROM taxi_zones z CROSS JOIN range(24) r(h) LEFT JOIN busy b ON b.zone_id = z.zone_id AND b.h = r.h
