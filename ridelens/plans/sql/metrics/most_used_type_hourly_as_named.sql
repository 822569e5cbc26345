SELECT hour_start, transport_type, count(*) AS trip_count, hour_start = max(hour_start) OVER () AS is_last_hour
FROM ${typed_trips}
GROUP BY hour_start, transport_type
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, max(seq)) = 1
