WITH compared AS (
    SELECT t.msg_key,
           t.origin IS DISTINCT FROM r.origin OR t.destination IS DISTINCT FROM r.destination AS by_place,
           t.capacity <> r.capacity AS by_capacity,
           t.transport_type IS DISTINCT FROM r.transport_type AS by_type,
           t.operator_name IS DISTINCT FROM r.operator_name AS by_operator
    FROM trips t
    ASOF JOIN ${route_instants} r ON t.msg_key = r.msg_key AND t.ts >= r.ts
    WHERE NOT r.is_delete
)
SELECT msg_key, count(*) AS trip_count,
       count(*) FILTER (by_place OR by_capacity OR by_type OR by_operator) AS stale_count,
       count(*) FILTER (by_place) AS place_diffs, count(*) FILTER (by_capacity) AS capacity_diffs,
       count(*) FILTER (by_type) AS type_diffs, count(*) FILTER (by_operator) AS operator_diffs
FROM compared
GROUP BY msg_key
