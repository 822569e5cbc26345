SELECT CASE WHEN max(occupancy) > 0 THEN 'global' ELSE '' END AS label, greatest(max(occupancy), 0) AS metricvalue
FROM ${operator_occupancies}
HAVING count(*) > 0
