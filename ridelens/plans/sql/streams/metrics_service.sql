WITH accepted AS MATERIALIZED (
    SELECT * EXCLUDE (status) FROM ${decode_trips} WHERE status = 'ok'
), route_log AS MATERIALIZED (
    SELECT * EXCLUDE (status), status = 'delete' AS is_delete FROM ${decode_routes} WHERE status <> 'bad'
), late AS (
    WITH trips AS (SELECT * FROM accepted)
    SELECT seq FROM ${late_data}
), of_all_trips AS (
    WITH trips AS (SELECT * FROM accepted)
    SELECT * FROM ${all_metrics} WHERE metrictype NOT LIKE '%InLastHour'
), of_trips_on_time AS (
    WITH trips AS (SELECT * FROM accepted ANTI JOIN late USING (seq))
    SELECT * FROM ${all_metrics} WHERE metrictype LIKE '%InLastHour'
)
SELECT * FROM of_all_trips
UNION ALL
SELECT * FROM of_trips_on_time
