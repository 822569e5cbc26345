SELECT transport_type, trip_count, total_passengers, metricvalue AS avg_passengers,
       row_number() OVER (ORDER BY total_passengers DESC, transport_type) = 1 AS is_leader
FROM ${avg_passengers_per_type}
