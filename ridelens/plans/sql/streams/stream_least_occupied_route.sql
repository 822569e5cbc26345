SELECT transport_type, route_id, seq, metricvalue AS min_occupancy
FROM ${least_occupied_route_per_type}
