WITH arrivals AS (
    SELECT transport_type, hour_start, max(ts) OVER (ORDER BY seq) AS stream_time FROM ${typed_trips}
), choices AS (
    SELECT *, unnest([0, 1, 3, 6, 12, 23, 48, 168]) AS grace_hours FROM arrivals
)
SELECT transport_type, grace_hours,
       count(*) FILTER (stream_time >= hour_start + to_hours(1 + grace_hours)) AS late_trips,
       count(*) AS trip_count, late_trips / trip_count AS late_share
FROM choices
GROUP BY transport_type, grace_hours
