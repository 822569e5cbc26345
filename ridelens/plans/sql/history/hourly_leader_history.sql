WITH hours AS (
    SELECT seq, transport_type, hour_start,
           count(*) OVER so_far AS hour_trips, sum(occupancy) OVER so_far AS hour_occupancy
    FROM ${typed_trips}
    WINDOW so_far AS (PARTITION BY transport_type, hour_start ORDER BY seq)
), records AS (
    SELECT *, max(hour_trips) OVER (ORDER BY seq) AS most, min(hour_occupancy) OVER (ORDER BY seq) AS lowest
    FROM hours
)
SELECT seq, transport_type, hour_start, hour_trips, hour_occupancy,
       first_value(transport_type) OVER (PARTITION BY most ORDER BY seq) AS most_used_type,
       most AS most_used_trips,
       first_value(transport_type) OVER (PARTITION BY round(lowest, 9) ORDER BY seq) AS least_occupied_type,
       lowest AS least_occupancy
FROM records
