SELECT metrictype, coalesce(routeid, 0) AS routeid, coalesce(transporttype, '') AS transporttype,
       coalesce(operatorname, '') AS operatorname, coalesce(passengername, '') AS passengername,
       metricid, metrictime, metricvalue
FROM metric_store
