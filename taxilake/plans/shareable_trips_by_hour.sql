-- Trips with another one between the same zones within five minutes.
WITH trips AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM taxi_trips)),
placed AS (
  SELECT t.id, t.tpep_pickup_datetime AS moment, p.zone_id AS pz, d.zone_id AS dz
  FROM trips t
  LEFT JOIN zone_cells p ON p.lon_grid = CAST(round(TRY_CAST(t.pickup_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3))
    AND p.lat_grid = CAST(round(TRY_CAST(t.pickup_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3))
  LEFT JOIN zone_cells d ON d.lon_grid = CAST(round(TRY_CAST(t.dropoff_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3))
    AND d.lat_grid = CAST(round(TRY_CAST(t.dropoff_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3))
  WHERE p.zone_id IS NOT NULL AND d.zone_id IS NOT NULL),
near AS (
  SELECT DISTINCT a.id FROM placed a JOIN placed b ON a.pz = b.pz AND a.dz = b.dz AND a.id <> b.id
    AND b.moment BETWEEN a.moment - INTERVAL 5 MINUTE AND a.moment + INTERVAL 5 MINUTE)
SELECT CAST(hour(timezone('UTC', moment)) AS INTEGER) AS pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(near.id) AS BIGINT) AS shareable_trips, COUNT(near.id) / COUNT(*) AS share
FROM placed LEFT JOIN near USING (id)
GROUP BY 1
