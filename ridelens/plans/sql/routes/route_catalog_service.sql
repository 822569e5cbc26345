WITH versions AS (
    SELECT id, origin, destination, capacity, transport_type, operator_name, seq AS last_seq FROM ${saving_requests}
    UNION ALL BY NAME
    SELECT * FROM route_catalog
)
SELECT *
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_seq DESC NULLS LAST) = 1
