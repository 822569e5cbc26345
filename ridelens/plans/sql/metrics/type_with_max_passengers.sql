SELECT transport_type, arg_max(h.total_passengers, seq) AS total_passengers, max(h.total_passengers) AS metricvalue
FROM ${type_passengers_history} h
GROUP BY transport_type
