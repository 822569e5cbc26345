WITH totals AS (
    SELECT total_passengers, total_capacity AS announced_capacity,
           (SELECT CAST(coalesce(sum(capacity), 0) AS BIGINT) FROM ${latest_routes}) AS current_capacity,
           metricvalue AS announced_occupancy
    FROM ${total_occupancy}
)
SELECT *, CASE WHEN current_capacity > 0 THEN 1e2 * total_passengers / current_capacity ELSE 0 END AS current_occupancy
FROM totals
