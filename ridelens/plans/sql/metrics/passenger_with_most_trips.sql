SELECT passenger_name, count(*) AS metricvalue
FROM trips
WHERE passenger_name IS NOT NULL
GROUP BY passenger_name
ORDER BY metricvalue DESC, max(seq)
LIMIT 1
