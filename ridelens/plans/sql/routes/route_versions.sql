WITH images AS (
    SELECT *, struct_pack(is_delete, id, origin, destination, capacity, transport_type, operator_name) AS image
    FROM ${route_instants}
), changes AS (
    SELECT * FROM images QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY msg_key ORDER BY ts)
)
SELECT msg_key, ts AS valid_from, lead(ts) OVER (PARTITION BY msg_key ORDER BY ts) AS valid_to,
       id, origin, destination, capacity, transport_type, operator_name
FROM changes
QUALIFY NOT is_delete
