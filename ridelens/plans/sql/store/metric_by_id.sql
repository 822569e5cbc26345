SELECT q.ts, q.lookup_arg, m.metricid IS NOT NULL AS is_found, m.*
FROM metric_requests q
LEFT JOIN (
    SELECT * FROM metric_store WHERE regexp_full_match(metricid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
) m ON m.metricid = lower(q.lookup_arg)
WHERE q.lookup_kind = 'id'
