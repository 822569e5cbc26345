SELECT transport_type, hour_start, count(*) AS metricvalue
FROM ${typed_trips}
GROUP BY transport_type, hour_start
ORDER BY metricvalue DESC, max(seq)
LIMIT 1
