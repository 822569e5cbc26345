WITH periods AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
    FROM ${typed_trips}
), per_type AS (
    SELECT period_start, transport_type, count(*) AS trip_count, max(seq) AS last_seq, avg(occupancy) AS mean
    FROM periods
    GROUP BY period_start, transport_type
)
SELECT period_start,
       first(transport_type ORDER BY trip_count DESC, last_seq) AS most_used_type,
       max(trip_count) AS most_used_trips,
       first(transport_type ORDER BY round(mean, 6), transport_type) AS least_occupied_type,
       first(mean ORDER BY round(mean, 6), transport_type) AS least_occupancy
FROM per_type
GROUP BY period_start
