-- Trips per UTC month with the percent change on the previous present month.
WITH counts AS (
  SELECT strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS trip_count
  FROM taxi_trips GROUP BY 1
), lagged AS (
  SELECT *, LAG(trip_count) OVER (ORDER BY month) AS prev FROM counts
), q AS (
  SELECT *, (2 * abs(CAST(trip_count - prev AS HUGEINT) * 10000) + abs(prev)) // NULLIF(2 * abs(prev), 0) AS hundredths
  FROM lagged
)
SELECT month, trip_count,
       CASE WHEN prev IS NULL OR prev = 0 THEN 'No change'
            ELSE (CASE WHEN trip_count < prev AND hundredths > 0 THEN '-' ELSE '' END)
                 || CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0')
       END AS mom_percent_change
FROM q
