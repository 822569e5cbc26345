SELECT * REPLACE (coalesce(capacity, 0) AS capacity)
FROM route_log
WHERE msg_key IS NOT NULL AND NOT is_delete
