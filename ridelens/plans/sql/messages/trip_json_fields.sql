WITH messages AS (
    SELECT * FROM trip_messages
), members AS (
    SELECT seq, name, if(kind IN ('OBJECT', 'ARRAY'), '', content) AS content,
           if(kind = 'BOOLEAN' AND content = 'true', 1, try_cast(number AS INTEGER)) AS number
    FROM ${json_members}
)
SELECT seq,
       max(content) FILTER (name = 'routeId') AS route_id,
       max(content) FILTER (name = 'route_id') AS legacy_route_id,
       max(content) FILTER (name = 'transportType') AS transport_type,
       coalesce(max(number) FILTER (name = 'currentPassengers')
                / nullif(max(number) FILTER (name = 'capacity'), 0) * 100, 0) AS occupancy
FROM messages
LEFT JOIN members USING (seq)
GROUP BY seq
