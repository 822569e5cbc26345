WITH numbered AS (
    SELECT *, count(*) FILTER (pause_micros IS NULL OR pause_micros > 3600000000)
              OVER (PARTITION BY passenger_name ORDER BY ts, seq) AS journey_no
    FROM ${passenger_legs}
)
SELECT passenger_name, journey_no, min(ts) AS start_ts, max(ts) AS end_ts,
       first(origin ORDER BY ts, seq) AS origin, last(destination ORDER BY ts, seq) AS destination,
       count(*) AS leg_count, count(DISTINCT transport_type) AS type_count
FROM numbered
GROUP BY passenger_name, journey_no
