SELECT count(*) AS record_count, CAST(sum(capacity) AS BIGINT) AS metricvalue
FROM ${announced_routes}
HAVING count(*) > 0
