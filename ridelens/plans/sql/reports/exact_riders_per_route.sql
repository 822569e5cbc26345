SELECT route_id, count(*) AS trip_count, count(DISTINCT passenger_name) AS riders
FROM trips
WHERE route_id IS NOT NULL
GROUP BY route_id
