SELECT metrictype, routeid, transporttype, operatorname, passengername,
       CAST(make_timestamp(epoch_us(metrictime)) AS DATE) AS metric_date,
       count(*) AS row_count, min(metricvalue) AS min_value, max(metricvalue) AS max_value, avg(metricvalue) AS avg_value,
       first(metricvalue ORDER BY metrictime, metricid) AS opening_value,
       last(metricvalue ORDER BY metrictime, metricid) AS closing_value
FROM ${metric_series}
WHERE isfinite(metricvalue)
GROUP BY ALL
