"""Brute-force DuckDB reference SQL for the deduplication queries, over the same tables."""

_CONNECTED_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM nodes
),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY a.id, b.id
),
links AS (
    SELECT shared.id, other
    FROM shared JOIN sizes a ON a.id = shared.id JOIN sizes b ON b.id = other
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN sizes USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b
    ON a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed
),
judged AS (
    SELECT doc_id, place, word, place + 19 <= n
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
