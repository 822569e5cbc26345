SELECT seq, route_id AS msg_key,
       CAST(json_object('tripId', trip_id, 'routeId', route_id, 'origin', origin, 'destination', destination,
                        'transportType', transport_type, 'operatorName', operator_name, 'capacity', capacity,
                        'currentPassengers', current_passengers, 'passengerName', passenger_name) AS VARCHAR) AS msg_value
FROM trips
