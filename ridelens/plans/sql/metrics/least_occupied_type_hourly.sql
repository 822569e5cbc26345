SELECT transport_type, hour_start, seq, hour_occupancy AS metricvalue
FROM ${hourly_leader_history}
ORDER BY round(hour_occupancy, 9), seq
LIMIT 1
