-- The 100 earliest days of the trips-per-day view.
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS trip_date, CAST(COUNT(*) AS BIGINT) AS trip_count
FROM taxi_trips GROUP BY 1 ORDER BY 1 LIMIT 100
