WITH metrics(record_kind, seq, metrictype, group_key, metricvalue, route, transporttype, passengername) AS (
    SELECT 'trip', t.seq, 'TotalPassengersPerRoute', t.route_id, CAST(h.route_total AS DOUBLE), r.id,
           coalesce(r.transport_type, 'Unknown'), ''
    FROM trips t
    JOIN ${passengers_per_route_history} h ON h.seq = t.seq
    ASOF JOIN ${route_instants} r ON t.route_id = r.msg_key AND t.ts >= r.ts
    WHERE NOT r.is_delete
    UNION ALL
    SELECT 'route', seq, 'AvailableSeatsPerRoute', CAST(seq AS VARCHAR), capacity, id, transport_type, ''
    FROM ${announced_routes}
    UNION ALL
    SELECT 'trip', seq, 'OccupancyPercentagePerTrip', CAST(seq AS VARCHAR), coalesce(metricvalue, 0),
           try_cast(regexp_extract(route_id, '^[0-9]{1,18}$') AS BIGINT), transport_type, ''
    FROM ${occupancy_per_trip}
    UNION ALL
    SELECT 'trip', seq, 'TotalPassengersForAllTrips', msg_key, key_total, 0, '', ''
    FROM ${passengers_per_route_history} WHERE msg_key IS NOT NULL
    UNION ALL
    SELECT 'route', seq, 'TotalSeatingCapacityForAllRoutes', '', sum(capacity) OVER (ORDER BY seq), 0, '', ''
    FROM ${announced_routes}
    UNION ALL
    SELECT record_kind, seq, 'TotalOccupancyPercentageForAllRoutes', '', occupancy, 0, '', ''
    FROM ${total_occupancy_history} WHERE occupancy IS NOT NULL
    UNION ALL
    SELECT 'trip', seq, 'AveragePassengersPerTransportType', transport_type, avg_passengers, 0, transport_type, ''
    FROM ${type_passengers_history}
    UNION ALL
    SELECT 'trip', seq, 'TransportTypeWithMaxPassengers', transport_type, peak_passengers, 0, transport_type, ''
    FROM ${type_passengers_history}
    UNION ALL
    SELECT 'trip', seq, 'RoutesWithLeastOccupancyPerTransportType', transport_type, min_occupancy,
           try_cast(regexp_extract(leader_route, '^[0-9]{1,18}$') AS BIGINT), transport_type, ''
    FROM ${least_occupied_route_history}
    UNION ALL
    SELECT 'trip', seq, 'OperatorWithMaxOccupancy', '', overall_max, 0, '', if(overall_max > 0, 'global', '')
    FROM ${operator_occupancy_history}
    UNION ALL
    SELECT 'trip', seq, 'PassengerWithMostTrips', '', leader_trips, 0, '', leader_name FROM ${running_leader}
    UNION ALL
    SELECT 'trip', seq, 'MostUsedTransportTypeInLastHour', '', most_used_trips, 0, most_used_type, ''
    FROM ${hourly_leader_history}
    UNION ALL
    SELECT 'trip', seq, 'LeastOccupiedTransportTypeInLastHour', '', least_occupancy, 0, least_occupied_type, ''
    FROM ${hourly_leader_history}
)
SELECT record_kind, seq, metrictype, group_key, metricvalue, coalesce(route, 0) AS routeid,
       transporttype, '' AS operatorname, passengername
FROM metrics
