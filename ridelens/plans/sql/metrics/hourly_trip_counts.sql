SELECT transport_type, hour_start, count(*) AS trip_count,
       count(*) FILTER (seq NOT IN (SELECT seq FROM ${late_data})) AS on_time_trips
FROM ${typed_trips}
GROUP BY transport_type, hour_start
