SELECT seq, ts, transport_type, current_passengers,
       time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
       CASE WHEN capacity > 0 THEN 1e2 * current_passengers / capacity ELSE 0 END AS occupancy
FROM trips
WHERE transport_type IS NOT NULL
