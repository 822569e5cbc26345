WITH trips AS (
    SELECT * FROM ${read_trips}
)
SELECT seq, 'OccupancyPercentagePerTrip' AS metrictype, coalesce(metricvalue, 0) AS metricvalue,
       coalesce(try_cast(regexp_extract(route_id, '^[0-9]{1,18}$') AS BIGINT), 0) AS routeid,
       transport_type AS transporttype
FROM ${occupancy_per_trip}
