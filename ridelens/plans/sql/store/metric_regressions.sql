WITH moments AS (
    SELECT metrictype, if(metrictype LIKE '%PerTransportType', transporttype, '') AS group_key, metrictime,
           max(if(metrictype LIKE '%Least%', -metricvalue, metricvalue)) AS score
    FROM ${metric_series}
    WHERE isfinite(metricvalue)
      AND metrictype IN ('OperatorWithMaxOccupancy', 'PassengerWithMostTrips', 'MostUsedTransportTypeInLastHour',
                         'RoutesWithLeastOccupancyPerTransportType', 'LeastOccupiedTransportTypeInLastHour')
    GROUP BY ALL
), compared AS (
    SELECT *, max(score) OVER (PARTITION BY metrictype, group_key ORDER BY metrictime) - score AS setback FROM moments
)
SELECT metrictype, group_key, count(*) AS moment_count, count(*) FILTER (setback > 0) AS regression_count,
       min(metrictime) FILTER (setback > 0) AS first_regression, max(setback) AS largest_setback
FROM compared
GROUP BY metrictype, group_key
