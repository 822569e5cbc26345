WITH gaps AS (
    SELECT route_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY route_id, trip_date ORDER BY ts))) / 6e7 AS gap
    FROM ${dated_trips}
    WHERE route_id IS NOT NULL
)
SELECT route_id, count(*) AS gap_count, avg(gap) AS avg_gap_minutes, max(gap) AS max_gap_minutes,
       sum(gap * gap) / (2 * sum(gap)) AS expected_wait_minutes
FROM gaps
WHERE gap > 0
GROUP BY route_id
