SELECT msg_key, seq, ts, id, origin, destination, coalesce(capacity, 0) AS capacity, transport_type, operator_name
FROM route_log
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC) = 1 AND NOT is_delete
