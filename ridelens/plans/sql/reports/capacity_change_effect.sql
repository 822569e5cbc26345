WITH changes AS (
    SELECT seq, msg_key, ts, lag(capacity) OVER (PARTITION BY msg_key ORDER BY ts, seq) AS old_capacity,
           capacity AS new_capacity
    FROM ${announced_routes}
    QUALIFY old_capacity <> new_capacity
)
SELECT c.*,
       count(*) FILTER (t.ts < c.ts) AS trips_before, count(*) FILTER (t.ts >= c.ts) AS trips_after,
       avg(t.current_passengers) FILTER (t.ts < c.ts) AS avg_before,
       avg(t.current_passengers) FILTER (t.ts >= c.ts) AS avg_after
FROM changes c
LEFT JOIN trips t ON t.msg_key = c.msg_key AND t.ts >= c.ts - INTERVAL 168 HOUR AND t.ts < c.ts + INTERVAL 168 HOUR
GROUP BY ALL
