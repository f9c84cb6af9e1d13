-- Trips picked up from 2016-03-15 (inclusive) to 2016-06-01 (exclusive), UTC.
SELECT * FROM taxi_trips
WHERE timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2016-03-15 00:00:00' AND timezone('UTC', tpep_pickup_datetime) < TIMESTAMP '2016-06-01 00:00:00'
