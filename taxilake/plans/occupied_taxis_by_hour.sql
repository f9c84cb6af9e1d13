-- Trips under way per UTC hour: each trip is laid over the hours it touches.
WITH trips AS (
  SELECT epoch_us(tpep_pickup_datetime) AS a, epoch_us(tpep_dropoff_datetime) AS b
  FROM (SELECT DISTINCT * FROM taxi_trips) WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
parts AS (
  SELECT h, greatest(a, h * 3600000000) AS a, least(b, (h + 1) * 3600000000) AS b
  FROM (SELECT a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM trips)),
changes AS (
  SELECT h, moment, SUM(step) AS step
  FROM (SELECT h, a AS moment, 1 AS step FROM parts UNION ALL SELECT h, b, -1 FROM parts) GROUP BY h, moment),
levels AS (SELECT h, SUM(step) OVER (PARTITION BY h ORDER BY moment) AS n FROM changes)
SELECT make_timestamptz(h * 3600000000) AS hour_start, CAST(MAX(n) AS BIGINT) AS peak_trips,
       (SELECT SUM(b - a) / 3600000000.0 FROM parts WHERE parts.h = levels.h) AS mean_trips
FROM levels GROUP BY h
