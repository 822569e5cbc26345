WITH calendar AS (
    SELECT CAST(trip_date AS TIMESTAMP) + to_hours(unnest(range(24))) AS utc_hour
    FROM (SELECT DISTINCT trip_date FROM ${dated_trips})
), counts AS (
    SELECT transport_type, date_trunc('hour', utc_time) AS utc_hour, count(*) AS rides
    FROM ${dated_trips}
    WHERE transport_type IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT transport_type, unnest((SELECT list(utc_hour) FROM calendar)) AS utc_hour
    FROM (SELECT DISTINCT transport_type FROM counts)
), usual AS (
    SELECT transport_type, timezone('UTC', utc_hour) AS hour_start, coalesce(rides, 0) AS trip_count,
           median(coalesce(rides, 0)) OVER (PARTITION BY transport_type, isodow(utc_hour), hour(utc_hour)) AS usual_count
    FROM grid
    LEFT JOIN counts USING (transport_type, utc_hour)
)
SELECT *, (trip_count - usual_count) / sqrt(usual_count + 1) AS score,
       CASE WHEN score > 3 THEN 'surge' WHEN score < -3 THEN 'slump' ELSE 'normal' END AS verdict
FROM usual
