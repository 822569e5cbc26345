SELECT * EXCLUDE (status)
FROM ${decode_trips}
WHERE status = 'ok'
