SELECT route_id, metricvalue AS total_passengers, last_seq, matched, id,
       CASE WHEN matched THEN coalesce(transport_type, 'Unknown') END AS transport_type
FROM ${passengers_per_route}
JOIN (SELECT route_id, max(seq) AS last_seq FROM trips GROUP BY route_id) USING (route_id)
