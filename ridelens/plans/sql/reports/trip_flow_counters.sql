WITH flagged AS (
    SELECT *, trip_id IS NOT NULL AND seq > min(seq) OVER (PARTITION BY trip_id) AS is_resent FROM ${dated_trips}
)
SELECT trip_date, count(*) AS trip_count, CAST(sum(current_passengers) AS BIGINT) AS total_passengers,
       count(*) FILTER (msg_key IS NULL OR route_id IS NULL) AS missing_key,
       count(*) FILTER (msg_key <> route_id) AS key_mismatch,
       count(*) FILTER (transport_type IS NULL OR operator_name IS NULL OR passenger_name IS NULL) AS missing_dimension,
       count(*) FILTER (capacity <= 0) AS no_capacity,
       count(*) FILTER (current_passengers < 0) AS negative_count,
       count(*) FILTER (capacity > 0 AND current_passengers > capacity) AS over_capacity,
       count(*) FILTER (is_resent) AS resent
FROM flagged
GROUP BY trip_date
