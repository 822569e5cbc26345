SELECT transport_type, total_passengers
FROM ${avg_passengers_per_type}
ORDER BY total_passengers DESC, transport_type
LIMIT 1
