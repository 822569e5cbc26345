WITH messages AS (
    SELECT * FROM trip_messages
), decoded AS (
    SELECT seq,
           max(content) FILTER (name = 'tripId') AS trip_id,
           max(content) FILTER (name = 'routeId') AS route_id,
           max(content) FILTER (name = 'origin') AS origin,
           max(content) FILTER (name = 'destination') AS destination,
           max(content) FILTER (name = 'transportType') AS transport_type,
           max(content) FILTER (name = 'operatorName') AS operator_name,
           try_cast(coalesce(max(number) FILTER (name = 'capacity'), 0) AS INTEGER) AS capacity,
           try_cast(coalesce(max(number) FILTER (name = 'currentPassengers'), 0) AS INTEGER) AS current_passengers,
           max(content) FILTER (name = 'passengerName') AS passenger_name
    FROM ${json_members}
    GROUP BY seq
    HAVING bool_and(CASE
        WHEN name IN ('capacity', 'currentPassengers') THEN kind = 'NULL' OR try_cast(number AS INTEGER) IS NOT NULL
        WHEN name IN ('tripId', 'routeId', 'origin', 'destination', 'transportType', 'operatorName', 'passengerName')
            THEN kind NOT IN ('OBJECT', 'ARRAY')
        ELSE true END)
)
SELECT m.seq, m.ts, m.msg_key, if(d.seq IS NULL, 'bad', 'ok') AS status, d.* EXCLUDE (seq)
FROM messages m
LEFT JOIN decoded d ON d.seq = m.seq
