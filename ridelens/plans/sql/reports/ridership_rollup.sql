SELECT CAST(3 - grouping(trip_date) - grouping(transport_type) - grouping(operator_name) AS INTEGER) AS detail_level,
       trip_date, transport_type, operator_name, count(*) AS trip_count,
       CAST(sum(current_passengers) AS BIGINT) AS total_passengers, CAST(sum(capacity) AS BIGINT) AS total_seats,
       count(DISTINCT passenger_name) AS rider_count
FROM ${dated_trips}
GROUP BY ROLLUP (trip_date, transport_type, operator_name)
HAVING count(*) > 0
