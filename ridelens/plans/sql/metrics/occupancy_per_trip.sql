SELECT * EXCLUDE (ts, passenger_name),
       CASE WHEN capacity > 0 THEN round(1e4 * current_passengers / capacity) / 100 + 0 END AS metricvalue
FROM trips
