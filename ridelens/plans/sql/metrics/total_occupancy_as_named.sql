WITH totals AS (
    SELECT (SELECT CAST(sum(current_passengers) AS BIGINT) FROM trips) AS total_passengers,
           count(*) AS route_count, CAST(sum(capacity) AS BIGINT) AS total_capacity
    FROM ${latest_routes}
)
SELECT *, CASE WHEN total_capacity > 0 THEN 1e2 * total_passengers / total_capacity ELSE 0 END AS occupancy
FROM totals
WHERE total_passengers IS NOT NULL AND route_count > 0
