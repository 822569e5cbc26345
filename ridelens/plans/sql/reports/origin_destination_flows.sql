WITH pairs AS (
    SELECT origin, destination, count(*) AS trip_count, CAST(sum(current_passengers) AS BIGINT) AS total_passengers
    FROM trips
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY origin, destination
)
SELECT p.*, coalesce(back.total_passengers, 0) AS return_passengers,
       p.trip_count / sum(p.trip_count) OVER (PARTITION BY p.origin) AS origin_share
FROM pairs p
LEFT JOIN pairs back ON back.origin = p.destination AND back.destination = p.origin
