-- Every trip with its UTC pickup month.
SELECT *, strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m') AS pickup_month FROM taxi_trips
