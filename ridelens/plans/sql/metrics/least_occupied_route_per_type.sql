SELECT transport_type, msg_key AS route_id, seq, occupancy AS metricvalue
FROM ${routed_occupancies}
QUALIFY row_number() OVER (PARTITION BY transport_type ORDER BY occupancy, seq) = 1
