SELECT *
FROM metric_store
WHERE metrictype = 'TotalPassengersPerRoute'
