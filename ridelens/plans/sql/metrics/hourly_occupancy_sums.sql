SELECT transport_type, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end,
       count(*) AS trip_count, sum(occupancy) AS occupancy_sum
FROM ${typed_trips}
GROUP BY transport_type, hour_start
