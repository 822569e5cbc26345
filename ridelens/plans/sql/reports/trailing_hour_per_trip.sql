SELECT seq, ts, transport_type, count(*) OVER past_hour AS trip_count,
       CAST(sum(current_passengers) OVER past_hour AS BIGINT) AS total_passengers
FROM trips
WHERE transport_type IS NOT NULL
WINDOW past_hour AS (PARTITION BY transport_type ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
