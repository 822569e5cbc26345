SELECT * REPLACE (coalesce(capacity, 0) AS capacity)
FROM route_log
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key, ts ORDER BY seq DESC) = 1
