SELECT route_id, list(hour(utc_time)) AS hours
FROM ${dated_trips}
WHERE route_id IS NOT NULL
GROUP BY route_id
HAVING count(*) >= 20
