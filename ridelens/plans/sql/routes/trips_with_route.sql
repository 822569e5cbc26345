SELECT t.seq, t.ts, t.msg_key,
       CASE WHEN t.msg_key IS NULL THEN 'no_key'
            WHEN NOT EXISTS (SELECT 1 FROM route_log l WHERE l.msg_key = t.msg_key) THEN 'unknown'
            WHEN r.seq IS NULL THEN 'early'
            WHEN r.is_delete THEN 'deleted'
            ELSE 'matched' END AS status,
       m.seq AS route_seq, m.id, m.origin, m.destination, m.capacity, m.transport_type, m.operator_name
FROM trips t
ASOF LEFT JOIN ${route_instants} r ON t.msg_key = r.msg_key AND t.ts >= r.ts
LEFT JOIN ${announced_routes} m ON m.seq = r.seq
