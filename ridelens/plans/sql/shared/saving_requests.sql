WITH matched AS (
    SELECT q.* REPLACE (coalesce(q.capacity, 0) AS capacity), c.id AS known_id
    FROM route_requests q
    LEFT JOIN route_catalog c ON c.id = CASE q.verb WHEN 'PUT' THEN q.path_id WHEN 'POST' THEN q.body_id END
)
SELECT seq, verb,
       CASE WHEN known_id IS NULL THEN 'created' ELSE 'overwritten' END AS outcome,
       coalesce(known_id, (SELECT coalesce(max(id), 0) FROM route_catalog)
                          + row_number() OVER (PARTITION BY known_id IS NULL ORDER BY seq)) AS id,
       origin, destination, capacity, transport_type, operator_name
FROM matched
WHERE known_id IS NOT NULL OR verb = 'POST'
