SELECT *, make_timestamp(epoch_us(ts)) AS utc_time, CAST(utc_time AS DATE) AS trip_date
FROM trips
