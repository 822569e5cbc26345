WITH running AS (
    SELECT seq, operator_name,
           max(occupancy) OVER (PARTITION BY operator_name ORDER BY seq) AS operator_max,
           greatest(max(occupancy) OVER (ORDER BY seq), 0) AS overall_max
    FROM ${operator_occupancies}
)
SELECT *, CASE WHEN overall_max > 0
               THEN first_value(operator_name) OVER (PARTITION BY overall_max ORDER BY seq) END AS leader_name
FROM running
