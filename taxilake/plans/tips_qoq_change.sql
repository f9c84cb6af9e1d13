-- Rounded tip totals per period and UTC hour, with the percent change on the
-- same hour's previous present period, computed in exact integer arithmetic.
WITH totals AS (
  SELECT strftime(timezone('UTC', tpep_pickup_datetime), '%Y') || '-Q' || CAST(quarter(timezone('UTC', tpep_pickup_datetime)) AS VARCHAR) AS quarter,
         CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
         CAST(round(SUM(tip_amount)) AS BIGINT) AS total_tips
  FROM taxi_trips
  GROUP BY 1, 2
), lagged AS (
  SELECT *, LAG(total_tips) OVER (PARTITION BY pickup_hour ORDER BY quarter) AS prev
  FROM totals
), q AS (
  SELECT *, (2 * abs(CAST(total_tips - prev AS HUGEINT) * 10000) + abs(prev)) // NULLIF(2 * abs(prev), 0) AS hundredths
  FROM lagged
)
SELECT quarter, pickup_hour, total_tips,
       CASE WHEN prev IS NULL OR prev = 0 THEN 'No change'
            WHEN total_tips IS NULL THEN NULL
            ELSE (CASE WHEN (total_tips - prev) * sign(prev) < 0 AND hundredths > 0 THEN '-' ELSE '' END)
                 || CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0')
       END AS qoq_percent_change
FROM q
ORDER BY 1, 2
