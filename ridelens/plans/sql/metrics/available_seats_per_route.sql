SELECT seq, id, transport_type, capacity AS metricvalue
FROM ${announced_routes}
