WITH published AS (
    SELECT *
    FROM route_log
    WHERE NOT is_delete AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), compared AS (
    SELECT coalesce(c.id, p.id) AS id, p.seq AS log_seq,
           CASE WHEN p.id IS NULL THEN 'unpublished' WHEN c.id IS NULL THEN 'not_in_catalog' ELSE 'differs' END AS problem,
           concat_ws(',', if(c.origin IS DISTINCT FROM p.origin, 'origin', NULL),
                          if(c.destination IS DISTINCT FROM p.destination, 'destination', NULL),
                          if(c.capacity <> coalesce(p.capacity, 0), 'capacity', NULL),
                          if(c.transport_type IS DISTINCT FROM p.transport_type, 'transport_type', NULL),
                          if(c.operator_name IS DISTINCT FROM p.operator_name, 'operator_name', NULL)) AS fields
    FROM route_catalog c
    FULL JOIN published p ON c.id = p.id
)
SELECT id, problem, log_seq, CASE WHEN problem = 'differs' THEN fields END AS changed_fields
FROM compared
WHERE problem <> 'differs' OR fields <> ''
