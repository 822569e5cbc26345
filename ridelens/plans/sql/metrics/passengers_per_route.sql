WITH totals AS (
    SELECT route_id, CAST(sum(current_passengers) AS BIGINT) AS metricvalue, arg_max(ts, seq) AS ts
    FROM trips
    WHERE route_id IS NOT NULL
    GROUP BY route_id
), found AS (
    SELECT t.*, r.seq AS route_seq
    FROM totals t
    ASOF LEFT JOIN ${route_instants} r ON t.route_id = r.msg_key AND t.ts >= r.ts
)
SELECT route_id, r.seq IS NOT NULL AS matched,
       id, origin, destination, capacity, transport_type, operator_name, metricvalue
FROM found
LEFT JOIN ${announced_routes} r ON r.seq = route_seq
