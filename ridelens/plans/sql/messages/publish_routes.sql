SELECT CAST(id AS VARCHAR) AS msg_key,
       CAST(json_object('id', id, 'origin', origin, 'destination', destination, 'capacity', capacity,
                        'transportType', transport_type, 'operatorName', operator_name) AS VARCHAR) AS msg_value
FROM route_catalog
