SELECT passenger_name, count(*) AS trip_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS named_trips
FROM trips
WHERE passenger_name IS NOT NULL
GROUP BY passenger_name
QUALIFY trip_estimate * 1000 >= named_trips
