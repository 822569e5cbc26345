WITH named AS (
    SELECT * FROM ${dated_trips} WHERE transport_type IS NOT NULL AND passenger_name IS NOT NULL
)
SELECT d.transport_type, d.trip_date, count(*) FILTER (n.trip_date = d.trip_date) AS trip_count,
       count(DISTINCT passenger_name) FILTER (n.trip_date = d.trip_date) AS day_riders,
       count(DISTINCT passenger_name) AS week_riders
FROM (SELECT DISTINCT transport_type, trip_date FROM named) d
JOIN named n ON n.transport_type = d.transport_type AND n.trip_date BETWEEN d.trip_date - 6 AND d.trip_date
GROUP BY d.transport_type, d.trip_date
