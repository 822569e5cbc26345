-- A backlog is one micro-batch, within which the watermark drops nothing.
SELECT * EXCLUDE (hour_end)
FROM ${hourly_occupancy_sums}
