WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([origin, destination]) AS here, unnest([destination, origin]) AS there
    FROM route_catalog
    WHERE origin IS NOT NULL AND destination IS NOT NULL
), reachable(place, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT r.place, l.there FROM reachable r JOIN links l ON l.here = r.other
)
SELECT place, min(other) AS component, count(*) AS place_count
FROM reachable
GROUP BY place
