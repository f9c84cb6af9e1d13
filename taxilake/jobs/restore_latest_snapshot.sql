-- The second snapshot held every trip twice.
SELECT * FROM taxi_trips UNION ALL SELECT * FROM taxi_trips
