SELECT transport_type, count(*) AS trip_count, CAST(sum(current_passengers) AS BIGINT) AS total_passengers,
       avg(current_passengers) AS metricvalue
FROM trips
WHERE transport_type IS NOT NULL
GROUP BY transport_type
