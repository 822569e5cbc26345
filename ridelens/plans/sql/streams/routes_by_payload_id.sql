SELECT id, seq, origin, destination, capacity, transport_type, operator_name
FROM ${decode_routes}
WHERE status = 'ok' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
