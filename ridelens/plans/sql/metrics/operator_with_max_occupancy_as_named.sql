SELECT operator_name, occupancy AS max_occupancy, seq,
       row_number() OVER (ORDER BY occupancy DESC, seq) = 1 AS is_leader
FROM ${operator_occupancies}
QUALIFY row_number() OVER (PARTITION BY operator_name ORDER BY occupancy DESC, seq) = 1
