WITH RECURSIVE links AS (
    SELECT DISTINCT origin, destination FROM route_catalog WHERE origin IS NOT NULL AND destination IS NOT NULL
), places AS (
    SELECT origin AS place FROM links UNION SELECT destination FROM links
), hubs AS (
    SELECT origin FROM links GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 5
), walks(place, legs, hub) AS (
    SELECT origin, 0, origin FROM hubs
    UNION
    SELECT l.destination, w.legs + 1, w.hub
    FROM walks w
    JOIN links l ON l.origin = w.place
    WHERE w.legs < (SELECT count(*) FROM places)
)
SELECT place, min(legs) AS leg_count, first(hub ORDER BY legs, hub) AS nearest_hub
FROM places
LEFT JOIN walks USING (place)
GROUP BY place
