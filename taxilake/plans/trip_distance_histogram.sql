-- Trips per whole-mile distance bin.
SELECT CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN NULL
            WHEN trip_distance < 0 THEN -1
            WHEN trip_distance >= 50 THEN 50
            ELSE CAST(floor(trip_distance) AS INTEGER) END AS bin,
       CAST(COUNT(*) AS BIGINT) AS trip_count
FROM taxi_trips
GROUP BY 1
