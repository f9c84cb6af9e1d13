-- Trips that began at most 250 m from longitude -73.98, latitude 40.75.
SELECT * FROM (
  SELECT *, 2 * 6371000 * asin(sqrt(
           pow(sin(radians(pickup_latitude - 40.75) / 2), 2)
           + cos(radians(40.75)) * cos(radians(pickup_latitude)) * pow(sin(radians(pickup_longitude + 73.98) / 2), 2)
         )) AS distance_m
  FROM (SELECT * FROM taxi_trips WHERE isfinite(pickup_longitude) AND isfinite(pickup_latitude)
          AND pickup_longitude BETWEEN -180 AND 180 AND pickup_latitude BETWEEN -90 AND 90))
WHERE distance_m <= 250
