SELECT trip_date, transport_type,
       CAST(row_number() OVER (PARTITION BY trip_date, transport_type
                               ORDER BY sum(current_passengers) DESC, route_id) AS INTEGER) AS route_rank,
       route_id, count(*) AS trip_count, CAST(sum(current_passengers) AS BIGINT) AS total_passengers
FROM ${dated_trips}
WHERE route_id IS NOT NULL AND transport_type IS NOT NULL
GROUP BY trip_date, transport_type, route_id
QUALIFY route_rank <= 10
