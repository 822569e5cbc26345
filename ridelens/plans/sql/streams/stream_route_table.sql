WITH records AS (
    SELECT 'log' AS came_from, * FROM route_log
    UNION ALL BY NAME
    SELECT 'message' AS came_from, *, status = 'delete' AS is_delete FROM ${decode_routes} WHERE status <> 'bad'
)
SELECT msg_key, came_from, seq, id, origin, destination, coalesce(capacity, 0) AS capacity, transport_type, operator_name
FROM records
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY came_from = 'message' DESC, seq DESC) = 1 AND NOT is_delete
