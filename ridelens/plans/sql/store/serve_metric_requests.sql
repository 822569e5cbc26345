WITH lookups AS (
    SELECT lookup_kind, lookup_arg, count(*) AS request_count FROM metric_requests GROUP BY ALL
), answered AS (
    SELECT *, CASE
        WHEN lookup_kind = 'all' THEN (SELECT count(*) FROM metric_store)
        WHEN lookup_kind = 'id' AND regexp_full_match(lookup_arg, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN (SELECT count(*) FROM metric_store WHERE metricid = lower(lookup_arg))
        WHEN lookup_kind = 'type' AND lookup_arg IS NOT NULL
            THEN (SELECT count(*) FROM metric_store WHERE metrictype = lookup_arg)
        END AS found
    FROM lookups
)
SELECT lookup_kind, lookup_arg, request_count,
       CASE WHEN found IS NULL THEN 400 WHEN found > 0 OR lookup_kind = 'all' THEN 200
            WHEN lookup_kind = 'id' THEN 404 ELSE 204 END AS status,
       coalesce(found, 0) AS row_count
FROM answered
