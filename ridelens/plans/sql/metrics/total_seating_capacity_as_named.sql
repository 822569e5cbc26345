SELECT count(*) AS route_count, CAST(sum(capacity) AS BIGINT) AS total_capacity
FROM ${latest_routes}
HAVING count(*) > 0
