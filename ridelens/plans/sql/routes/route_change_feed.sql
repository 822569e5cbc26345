WITH images AS (
    SELECT * REPLACE (coalesce(capacity, 0) AS capacity), lag(seq) OVER (PARTITION BY id ORDER BY seq) AS previous_seq
    FROM route_log
    WHERE NOT is_delete AND id IS NOT NULL
)
SELECT n.seq, n.ts, n.id, n.previous_seq,
       concat_ws(',', if(n.origin IS DISTINCT FROM o.origin, 'origin', NULL),
                      if(n.destination IS DISTINCT FROM o.destination, 'destination', NULL),
                      if(n.capacity <> o.capacity, 'capacity', NULL),
                      if(n.transport_type IS DISTINCT FROM o.transport_type, 'transport_type', NULL),
                      if(n.operator_name IS DISTINCT FROM o.operator_name, 'operator_name', NULL)) AS changed_fields,
       n.origin, n.destination, n.capacity, n.transport_type, n.operator_name
FROM images n
JOIN images o ON o.seq = n.previous_seq
WHERE changed_fields <> ''
