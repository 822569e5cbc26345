SELECT *, dense_rank() OVER (ORDER BY trip_date DESC) <= 7 AS is_held_out
FROM ${dated_trips}
