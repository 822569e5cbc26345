SELECT 'passenger' AS board, passenger_name AS leader_name, CAST(metricvalue AS DOUBLE) AS score,
       (SELECT max(seq) FROM trips t WHERE t.passenger_name = p.passenger_name) AS reached_seq
FROM ${passenger_with_most_trips} p
UNION ALL
SELECT 'operator', operator_name, max_occupancy, seq
FROM ${operator_with_max_occupancy_as_named}
WHERE is_leader
