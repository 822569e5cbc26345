WITH metrics(metrictype, group_key, metricvalue, route, transporttype, passengername) AS (
    SELECT 'TotalPassengersPerRoute', route_id, CAST(metricvalue AS DOUBLE), id, coalesce(transport_type, 'Unknown'), ''
    FROM ${passengers_per_route} WHERE matched
    UNION ALL
    SELECT 'AvailableSeatsPerRoute', CAST(seq AS VARCHAR), metricvalue, id, transport_type, ''
    FROM ${available_seats_per_route}
    UNION ALL
    SELECT 'OccupancyPercentagePerTrip', CAST(seq AS VARCHAR), metricvalue,
           try_cast(regexp_extract(route_id, '^[0-9]{1,18}$') AS BIGINT), transport_type, ''
    FROM ${occupancy_per_trip}
    UNION ALL
    SELECT 'TotalPassengersForAllTrips', msg_key, metricvalue, 0, '', '' FROM ${total_passengers}
    UNION ALL
    SELECT 'TotalSeatingCapacityForAllRoutes', '', metricvalue, 0, '', '' FROM ${total_seating_capacity}
    UNION ALL
    SELECT 'TotalOccupancyPercentageForAllRoutes', '', metricvalue, 0, '', '' FROM ${total_occupancy}
    UNION ALL
    SELECT 'AveragePassengersPerTransportType', transport_type, metricvalue, 0, transport_type, ''
    FROM ${avg_passengers_per_type}
    UNION ALL
    SELECT 'TransportTypeWithMaxPassengers', transport_type, metricvalue, 0, transport_type, ''
    FROM ${type_with_max_passengers}
    UNION ALL
    SELECT 'RoutesWithLeastOccupancyPerTransportType', transport_type, metricvalue,
           try_cast(regexp_extract(route_id, '^[0-9]{1,18}$') AS BIGINT), transport_type, ''
    FROM ${least_occupied_route_per_type}
    UNION ALL
    SELECT 'OperatorWithMaxOccupancy', '', metricvalue, 0, '', label FROM ${operator_with_max_occupancy}
    UNION ALL
    SELECT 'PassengerWithMostTrips', '', metricvalue, 0, '', passenger_name FROM ${passenger_with_most_trips}
    UNION ALL
    SELECT 'MostUsedTransportTypeInLastHour', '', metricvalue, 0, transport_type, '' FROM ${most_used_type_hourly}
    UNION ALL
    SELECT 'LeastOccupiedTransportTypeInLastHour', '', metricvalue, 0, transport_type, ''
    FROM ${least_occupied_type_hourly}
)
SELECT metrictype, group_key, coalesce(metricvalue, 0) AS metricvalue, coalesce(route, 0) AS routeid,
       transporttype, '' AS operatorname, passengername
FROM metrics
