-- Trip-free dates between the first and last pickup date of 2015-2016,
-- with the length of the run holding each.
WITH present AS (
  SELECT DISTINCT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS d FROM taxi_trips
  WHERE year(timezone('UTC', tpep_pickup_datetime)) BETWEEN 2015 AND 2016
), span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM present
), calendar AS (
  SELECT CAST(t.ts AS DATE) AS d
  FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(ts)
), missing AS (
  SELECT d FROM calendar WHERE d NOT IN (SELECT d FROM present)
), runs AS (
  SELECT d, d - CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS run FROM missing
)
SELECT d AS trip_date, CAST(COUNT(*) OVER (PARTITION BY run) AS INTEGER) AS gap_days FROM runs
