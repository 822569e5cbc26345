WITH marked AS (
    SELECT route_id, seq, 1e2 * current_passengers / capacity AS occupancy,
           CAST(current_passengers AS BIGINT) * 5 >= CAST(capacity AS BIGINT) * 4 AS is_crowded
    FROM trips
    WHERE route_id IS NOT NULL AND capacity > 0
), numbered AS (
    SELECT *, count(*) FILTER (NOT is_crowded) OVER (PARTITION BY route_id ORDER BY seq) AS run FROM marked
)
SELECT route_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS trip_count, max(occupancy) AS peak_occupancy
FROM numbered
WHERE is_crowded
GROUP BY route_id, run
HAVING count(*) >= 3
