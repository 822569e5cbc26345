WITH running AS (
    SELECT seq, transport_type, count(*) OVER so_far AS trip_count,
           CAST(sum(current_passengers) OVER so_far AS BIGINT) AS total_passengers
    FROM trips
    WHERE transport_type IS NOT NULL
    WINDOW so_far AS (PARTITION BY transport_type ORDER BY seq)
)
SELECT *, total_passengers / trip_count AS avg_passengers,
       max(total_passengers) OVER (PARTITION BY transport_type ORDER BY seq) AS peak_passengers
FROM running
