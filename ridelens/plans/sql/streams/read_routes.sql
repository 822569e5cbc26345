SELECT seq, ts, msg_key, status = 'delete' AS is_delete, id, origin, destination, capacity, transport_type, operator_name
FROM ${decode_routes}
WHERE status <> 'bad'
