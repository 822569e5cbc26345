SELECT origin AS place, previous_route AS from_route, route_id AS to_route, count(*) AS transfer_count,
       count(DISTINCT passenger_name) AS rider_count, avg(pause_micros) / 1e6 AS avg_gap_seconds
FROM ${passenger_legs}
WHERE pause_micros <= 3600000000 AND origin = previous_destination AND route_id <> previous_route
GROUP BY ALL
