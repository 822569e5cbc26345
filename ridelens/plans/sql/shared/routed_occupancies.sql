SELECT t.seq, t.msg_key, r.transport_type, 1e2 * t.current_passengers / t.capacity AS occupancy
FROM trips t
ASOF JOIN ${route_instants} r ON t.msg_key = r.msg_key AND t.ts >= r.ts
WHERE t.capacity <> 0 AND NOT r.is_delete AND r.transport_type IS NOT NULL
