SELECT seq, operator_name, 1e2 * current_passengers / capacity AS occupancy
FROM trips
WHERE operator_name IS NOT NULL AND capacity <> 0
