WITH records AS (
    SELECT 'archive' AS came_from, * FROM trips
    UNION ALL
    SELECT 'message', * EXCLUDE (status) FROM ${decode_trips} WHERE status = 'ok'
)
SELECT *
FROM records
QUALIFY trip_id IS NULL OR row_number() OVER (PARTITION BY trip_id ORDER BY came_from = 'message' DESC, seq DESC) = 1
