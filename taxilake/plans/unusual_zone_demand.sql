-- Pickups per zone and UTC date against the median of the same weekday in the four weeks before and after.
WITH dates AS (SELECT CAST(d AS DATE) AS trip_date FROM range(DATE '2015-01-01', DATE '2017-01-01', INTERVAL 1 DAY) r(d)),
busy AS (
  SELECT zone_id, CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS trip_date, count(*) AS n
  FROM taxi_trips JOIN zone_cells
    ON lon_grid = CAST(round(TRY_CAST(pickup_longitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3))
   AND lat_grid = CAST(round(TRY_CAST(pickup_latitude AS DECIMAL(16,13)), 3) AS DECIMAL(7,3))
  GROUP BY ALL),
daily AS (SELECT z.zone_id, trip_date, borough, zone_name, COALESCE(n, 0) AS pickups
          FROM taxi_zones z CROSS JOIN dates LEFT JOIN busy USING (zone_id, trip_date)),
usual AS (
  SELECT d.zone_id, d.trip_date, median(o.pickups) AS usual_pickups
  FROM daily d CROSS JOIN (VALUES (-28), (-21), (-14), (-7), (7), (14), (21), (28)) w(days)
  JOIN daily o ON o.zone_id = d.zone_id AND o.trip_date = d.trip_date + w.days
  GROUP BY ALL)
SELECT zone_id, trip_date, borough, zone_name, pickups, CAST(usual_pickups AS DOUBLE) AS usual_pickups,
       pickups - CAST(usual_pickups AS DOUBLE) AS difference
FROM daily LEFT JOIN usual USING (zone_id, trip_date)
