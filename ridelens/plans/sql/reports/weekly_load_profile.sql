WITH slots AS (
    SELECT transport_type, CAST(isodow(utc_time) AS INTEGER) AS day_of_week, CAST(hour(utc_time) AS INTEGER) AS hour_of_day,
           count(*) AS trip_count, list_sort(list(1e2 * current_passengers / capacity)) AS sorted
    FROM ${dated_trips}
    WHERE transport_type IS NOT NULL AND capacity > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), list_avg(sorted) AS avg_occupancy,
       sorted[(trip_count + 1) // 2] AS median_occupancy, sorted[(9 * trip_count + 9) // 10] AS p90_occupancy
FROM slots
