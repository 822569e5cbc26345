WITH last_updates AS (
    SELECT * REPLACE (coalesce(capacity, 0) AS capacity), count(*) OVER (PARTITION BY path_id) AS request_count
    FROM route_requests
    WHERE verb = 'PUT'
    QUALIFY row_number() OVER (PARTITION BY path_id ORDER BY seq DESC) = 1
)
SELECT path_id, request_count, seq AS last_seq,
       CASE WHEN row(u.origin, u.destination, u.capacity, u.transport_type, u.operator_name) IS DISTINCT FROM
                 row(c.origin, c.destination, c.capacity, c.transport_type, c.operator_name)
            THEN 'changed' ELSE 'unchanged' END AS outcome,
       u.origin, u.destination, u.capacity, u.transport_type, u.operator_name
FROM last_updates u
JOIN route_catalog c ON c.id = u.path_id
UNION ALL BY NAME
SELECT path_id, request_count, seq AS last_seq, 'not_found' AS outcome
FROM last_updates u
ANTI JOIN route_catalog c ON c.id = u.path_id
