-- Trips per ISO weekday and UTC hour, with the distinct dates involved.
SELECT CAST(isodow(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS weekday, CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
       CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(COUNT(DISTINCT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE)) AS BIGINT) AS days
FROM taxi_trips
GROUP BY 1, 2
