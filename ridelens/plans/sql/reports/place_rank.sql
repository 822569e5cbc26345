WITH RECURSIVE links AS (
    SELECT origin, destination, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM trips
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY origin, destination
), places AS (
    SELECT place, count(*) OVER () AS place_count
    FROM (SELECT origin AS place FROM links UNION SELECT destination FROM links)
), scores(step, place, score) AS (
    SELECT 0, place, 1 / place_count FROM places
    UNION ALL
    SELECT s.step + 1, s.place,
           0.15 / place_count + 0.85 * (coalesce(received, 0) + coalesce(sum(s.score) FILTER (
               s.place NOT IN (SELECT origin FROM links)) OVER (), 0) / place_count)
    FROM scores s
    JOIN places USING (place)
    LEFT JOIN (
        SELECT destination, sum(score * share) AS received FROM scores JOIN links ON origin = place GROUP BY destination
    ) ON destination = s.place
    WHERE s.step < 20
)
SELECT place, score
FROM scores
WHERE step = 20
