WITH messages AS (
    SELECT * FROM route_messages
), decoded AS (
    SELECT seq,
           max(number) FILTER (name = 'id') AS id,
           max(content) FILTER (name = 'origin') AS origin,
           max(content) FILTER (name = 'destination') AS destination,
           try_cast(coalesce(max(number) FILTER (name = 'capacity'), 0) AS INTEGER) AS capacity,
           max(content) FILTER (name = 'transportType') AS transport_type,
           max(content) FILTER (name = 'operatorName') AS operator_name
    FROM ${json_members}
    GROUP BY seq
    HAVING bool_and(CASE
        WHEN name = 'id' THEN kind = 'NULL' OR number IS NOT NULL
        WHEN name = 'capacity' THEN kind = 'NULL' OR try_cast(number AS INTEGER) IS NOT NULL
        WHEN name IN ('origin', 'destination', 'transportType', 'operatorName') THEN kind NOT IN ('OBJECT', 'ARRAY')
        ELSE true END)
)
SELECT m.seq, m.ts, m.msg_key,
       CASE WHEN m.msg_value IS NULL THEN 'delete' WHEN d.seq IS NULL THEN 'bad' ELSE 'ok' END AS status,
       d.* EXCLUDE (seq)
FROM messages m
LEFT JOIN decoded d ON d.seq = m.seq
