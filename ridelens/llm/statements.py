"""DuckDB reference SQL for the benchmark leak and embedding duplicate queries, using all-pairs comparison."""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, row_number() OVER () AS number,
           regexp_extract_all(replace(lower(nfc_normalize(text)), 'ß', 'ss'), '[\pL\pM\pN]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), shingles AS MATERIALIZED (
    SELECT kind, id, number, len(own) AS size, unnest(own) AS shingle
    FROM (
        SELECT *, list_distinct([array_to_string(words[i:i + width - 1], ' ')
                                 FOR i IN range(1, len(words) - width + 2)]) AS own
        FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 5)
    )
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS shared_shingles, i.size AS item_shingles,
       count(*) / i.size AS containment
FROM shingles d JOIN shingles i USING (shingle)
WHERE d.kind = 'document' AND i.kind = 'item'
GROUP BY d.id, d.number, i.id, i.number, i.size
HAVING containment >= 0.8
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach
GROUP BY vec_id
"""
