WITH running AS (
    SELECT seq, transport_type,
           min(struct_pack(occupancy, seq, msg_key)) OVER (PARTITION BY transport_type ORDER BY seq) AS leader
    FROM ${routed_occupancies}
)
SELECT seq, transport_type, leader.msg_key AS leader_route, leader.seq AS leader_seq, leader.occupancy AS min_occupancy
FROM running
