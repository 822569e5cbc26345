SELECT operator_name, list_sort(list(1e2 * current_passengers / capacity)) AS occupancies
FROM trips
WHERE operator_name IS NOT NULL AND capacity > 0
GROUP BY operator_name
