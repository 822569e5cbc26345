WITH earlier AS (
    SELECT * FROM ${split_trips} WHERE NOT is_held_out
), rates AS (
    SELECT transport_type, count(*) / 24 / (SELECT count(DISTINCT trip_date) FROM earlier) AS forecast_trips
    FROM earlier
    GROUP BY transport_type
)
SELECT transport_type, hour_start, trip_count AS actual_trips, forecast_trips
FROM ${hourly_demand_anomalies}
JOIN rates USING (transport_type)
WHERE CAST(timezone('UTC', hour_start) AS DATE) > (SELECT max(trip_date) FROM earlier)
