-- Records stored more than once, with their number of copies.
SELECT *, CAST(COUNT(*) AS BIGINT) AS copies
FROM taxi_trips
GROUP BY ALL
HAVING COUNT(*) > 1
