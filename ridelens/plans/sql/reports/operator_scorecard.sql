WITH offered AS (
    SELECT operator_name, count(*) AS routes, sum(capacity) AS seats FROM route_catalog GROUP BY operator_name
), carried AS (
    SELECT operator_name, count(*) AS rides, sum(current_passengers) AS people, count(DISTINCT passenger_name) AS riders,
           1e2 * sum(current_passengers) FILTER (capacity > 0) / sum(capacity) FILTER (capacity > 0) AS load_factor,
           avg(CAST(current_passengers >= capacity AS INTEGER)) FILTER (capacity > 0) AS full_share
    FROM trips
    GROUP BY operator_name
)
SELECT operator_name, coalesce(routes, 0) AS route_count, CAST(coalesce(seats, 0) AS BIGINT) AS seats_offered,
       coalesce(rides, 0) AS trip_count, CAST(coalesce(people, 0) AS BIGINT) AS total_passengers,
       coalesce(riders, 0) AS rider_count, load_factor, full_share,
       rank() OVER (ORDER BY coalesce(people, 0) DESC) AS passenger_rank
FROM offered
FULL JOIN carried USING (operator_name)
WHERE operator_name IS NOT NULL
