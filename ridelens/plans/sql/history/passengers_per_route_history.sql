SELECT seq, route_id,
       CAST(sum(current_passengers) FILTER (route_id IS NOT NULL) OVER by_route AS BIGINT) AS route_total,
       msg_key,
       CAST(sum(current_passengers) FILTER (msg_key IS NOT NULL) OVER by_key AS BIGINT) AS key_total
FROM trips
WINDOW by_route AS (PARTITION BY route_id ORDER BY seq), by_key AS (PARTITION BY msg_key ORDER BY seq)
