SELECT *
FROM trips
QUALIFY trip_id IS NULL OR row_number() OVER (PARTITION BY trip_id ORDER BY seq) = 1
