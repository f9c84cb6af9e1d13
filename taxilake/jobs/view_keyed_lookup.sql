-- The month tip view rows for 2016-01..2016-03 and hours 7..9.
WITH totals AS (
  SELECT strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m') AS month,
         CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
         CAST(round(SUM(tip_amount)) AS BIGINT) AS total_tips
  FROM taxi_trips
  GROUP BY 1, 2
), lagged AS (
  SELECT *, LAG(total_tips) OVER (PARTITION BY pickup_hour ORDER BY month) AS prev
  FROM totals
), q AS (
  SELECT *, (2 * abs(CAST(total_tips - prev AS HUGEINT) * 10000) + abs(prev)) // NULLIF(2 * abs(prev), 0) AS hundredths
  FROM lagged
)
SELECT month, pickup_hour, total_tips,
       CASE WHEN prev IS NULL OR prev = 0 THEN 'No change'
            WHEN total_tips IS NULL THEN NULL
            ELSE (CASE WHEN (total_tips - prev) * sign(prev) < 0 AND hundredths > 0 THEN '-' ELSE '' END)
                 || CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0')
       END AS mom_percent_change
FROM q
WHERE month BETWEEN '2016-01' AND '2016-03' AND pickup_hour BETWEEN 7 AND 9
