WITH RECURSIVE asked AS MATERIALIZED (
    SELECT * REPLACE (coalesce(capacity, 0) AS capacity), row_number() OVER (ORDER BY seq) AS turn,
           CASE verb WHEN 'PUT' THEN path_id WHEN 'POST' THEN body_id END AS named,
           coalesce(named IN (SELECT id FROM route_catalog), false) AS is_listed,
           (SELECT coalesce(max(id), 0) FROM route_catalog) AS last_listed
    FROM route_requests
), walk(turn, newest, is_known) AS (
    SELECT CAST(0 AS BIGINT), coalesce(max(id), 0), false FROM route_catalog
    UNION ALL
    SELECT turn, newest + CAST(verb = 'POST' AND NOT known AS BIGINT), known
    FROM (
        SELECT a.turn, newest, verb, is_listed OR coalesce(named > last_listed AND named <= newest, false) AS known
        FROM walk JOIN asked a ON a.turn = walk.turn + 1
    )
), saves AS (
    SELECT seq, is_known, CASE WHEN is_known THEN named ELSE newest END AS id,
           origin, destination, capacity, transport_type, operator_name
    FROM asked JOIN walk USING (turn)
    WHERE is_known OR verb = 'POST'
    UNION ALL BY NAME
    SELECT * FROM route_catalog
), compared AS (
    SELECT *, (origin, destination, capacity, transport_type, operator_name) AS image,
           CASE WHEN NOT is_known THEN 'created'
                WHEN image IS DISTINCT FROM lag(image) OVER edits THEN 'changed' ELSE 'unchanged' END AS outcome,
           lead(seq) OVER edits IS NULL AS is_current
    FROM saves
    WINDOW edits AS (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT seq, coalesce(outcome, 'rejected') AS outcome, id, origin, destination, capacity, transport_type, operator_name,
       CAST(id IS NOT NULL AS BIGINT) AS routes_sent,
       CAST(compared.outcome IS NOT DISTINCT FROM 'changed' AS BIGINT) AS dbinfo_sent,
       coalesce(is_current, false) AS is_current
FROM (SELECT seq FROM route_requests)
LEFT JOIN compared USING (seq)
