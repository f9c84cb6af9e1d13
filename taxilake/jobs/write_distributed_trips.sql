-- The bucketed copy holds every trip.
SELECT * FROM taxi_trips
