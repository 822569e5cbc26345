SELECT msg_key, CAST(sum(current_passengers) AS BIGINT) AS metricvalue
FROM trips
WHERE msg_key IS NOT NULL
GROUP BY msg_key
