SELECT *,
       epoch_us(ts) - epoch_us(lag(ts) OVER legs) AS pause_micros,
       lag(route_id) OVER legs AS previous_route,
       lag(destination) OVER legs AS previous_destination
FROM ${stream_unique_trips}
WHERE passenger_name <> ''
WINDOW legs AS (PARTITION BY passenger_name ORDER BY ts, seq)
