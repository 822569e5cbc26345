WITH latest AS (
    SELECT route_id, ts, current_passengers, count(*) OVER (PARTITION BY route_id) AS rides
    FROM trips
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT r.msg_key, r.transport_type, r.capacity, coalesce(t.rides, 0) AS trip_count,
       t.ts AS last_trip_ts, t.current_passengers AS last_passengers,
       CAST(r.capacity AS BIGINT) - coalesce(t.current_passengers, 0) AS seats_left
FROM ${latest_routes} r
LEFT JOIN latest t ON t.route_id = r.msg_key
