-- Trips before 2016-01-01 UTC end up archived, the others stay live.
SELECT *, CASE WHEN timezone('UTC', tpep_pickup_datetime) < TIMESTAMP '2016-01-01 00:00:00' THEN 'archive' ELSE 'live' END AS location
FROM taxi_trips
