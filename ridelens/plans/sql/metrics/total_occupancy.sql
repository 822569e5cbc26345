WITH totals AS (
    SELECT (SELECT CAST(sum(current_passengers) AS BIGINT) FROM trips) AS total_passengers,
           (SELECT metricvalue FROM ${total_seating_capacity}) AS total_capacity
)
SELECT *, CASE WHEN total_capacity > 0 THEN 1e2 * total_passengers / total_capacity ELSE 0 END AS metricvalue
FROM totals
WHERE total_passengers IS NOT NULL AND total_capacity IS NOT NULL
