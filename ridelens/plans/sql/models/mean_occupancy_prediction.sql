SELECT seq, 1e2 * current_passengers / capacity AS actual_occupancy,
       avg(actual_occupancy) FILTER (NOT is_held_out) OVER () AS predicted_occupancy
FROM ${split_trips}
WHERE capacity > 0
QUALIFY is_held_out
