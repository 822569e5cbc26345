SELECT seq, ts, transport_type, hour_start, max(ts) OVER (ORDER BY seq) AS stream_time
FROM ${typed_trips}
QUALIFY stream_time >= hour_start + INTERVAL 24 HOUR
