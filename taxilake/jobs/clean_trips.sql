-- Each trip record once, with mended positions, its copies and whether it can be used.
WITH counted AS (SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL),
judged AS (
  SELECT *,
    COALESCE(isfinite(pickup_longitude) AND isfinite(pickup_latitude), false)
      AND NOT (pickup_longitude = 0 AND pickup_latitude = 0) AS p_known,
    COALESCE(isfinite(dropoff_longitude) AND isfinite(dropoff_latitude), false)
      AND NOT (dropoff_longitude = 0 AND dropoff_latitude = 0) AS d_known,
    pickup_latitude BETWEEN -74.05 AND -73.75 AND pickup_longitude BETWEEN 40.63 AND 40.85 AS p_swapped,
    dropoff_latitude BETWEEN -74.05 AND -73.75 AND dropoff_longitude BETWEEN 40.63 AND 40.85 AS d_swapped
  FROM counted),
mended AS (
  SELECT * REPLACE (
    CASE WHEN p_known THEN CASE WHEN p_swapped THEN pickup_latitude ELSE pickup_longitude END END AS pickup_longitude,
    CASE WHEN p_known THEN CASE WHEN p_swapped THEN pickup_longitude ELSE pickup_latitude END END AS pickup_latitude,
    CASE WHEN d_known THEN CASE WHEN d_swapped THEN dropoff_latitude ELSE dropoff_longitude END END AS dropoff_longitude,
    CASE WHEN d_known THEN CASE WHEN d_swapped THEN dropoff_longitude ELSE dropoff_latitude END END AS dropoff_latitude)
  FROM judged)
SELECT * EXCLUDE (p_known, d_known, p_swapped, d_swapped),
       COALESCE(tpep_dropoff_datetime > tpep_pickup_datetime AND pickup_longitude BETWEEN -74.05 AND -73.75
                AND pickup_latitude BETWEEN 40.63 AND 40.85, false) AS usable
FROM mended
