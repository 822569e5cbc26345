SELECT *, metricvalue - lead(metricvalue) OVER newest_first AS value_change, count(*) OVER series AS row_count
FROM ${metric_series}
WINDOW series AS (PARTITION BY metrictype, routeid, transporttype, operatorname, passengername),
       newest_first AS (PARTITION BY metrictype, routeid, transporttype, operatorname, passengername
                        ORDER BY metrictime DESC, metricid DESC)
QUALIFY row_number() OVER newest_first = 1
