WITH records AS (
    SELECT 'trip' AS record_kind, seq, ts, current_passengers, NULL AS capacity FROM trips
    UNION ALL
    SELECT 'route', seq, ts, NULL, capacity FROM ${announced_routes}
), running AS (
    SELECT record_kind, seq, ts,
           CAST(sum(current_passengers) OVER so_far AS BIGINT) AS total_passengers,
           CAST(sum(capacity) OVER so_far AS BIGINT) AS total_capacity
    FROM records
    WINDOW so_far AS (ORDER BY ts, record_kind, seq)
)
SELECT *, CASE WHEN total_passengers IS NULL OR total_capacity IS NULL THEN NULL
               WHEN total_capacity > 0 THEN 1e2 * total_passengers / total_capacity
               ELSE 0 END AS occupancy
FROM running
