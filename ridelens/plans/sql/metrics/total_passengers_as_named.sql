SELECT count(*) AS trip_count, CAST(sum(current_passengers) AS BIGINT) AS total_passengers
FROM trips
HAVING count(*) > 0
