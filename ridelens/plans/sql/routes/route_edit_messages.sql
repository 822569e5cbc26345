WITH saves AS (
    SELECT *, struct_pack(origin, destination, capacity, transport_type, operator_name) AS image FROM ${saving_requests}
), catalog AS (
    SELECT id, struct_pack(origin, destination, capacity, transport_type, operator_name) AS initial FROM route_catalog
), compared AS (
    SELECT *, coalesce(lag(image) OVER (PARTITION BY id ORDER BY seq), initial) AS before
    FROM saves
    LEFT JOIN catalog USING (id)
)
SELECT unnest(if(outcome = 'overwritten' AND image IS DISTINCT FROM before, ['Routes', 'DBInfo'], ['Routes'])) AS topic,
       seq, CAST(id AS VARCHAR) AS msg_key, id, origin, destination, capacity, transport_type, operator_name
FROM compared
