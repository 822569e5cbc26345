SELECT *,
       CASE WHEN metrictime < max(metrictime) OVER () - INTERVAL 168 HOUR AND row_number() OVER series > 1
            THEN 'archive' ELSE 'live' END AS stored_in
FROM metric_store
WINDOW series AS (
    PARTITION BY metrictype, coalesce(routeid, 0), coalesce(transporttype, ''), coalesce(operatorname, ''),
                 coalesce(passengername, '')
    ORDER BY metrictime DESC, metricid DESC
)
