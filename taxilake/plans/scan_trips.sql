-- Every stored trip row.
SELECT * FROM taxi_trips
