"""Brute-force reference implementations of the deduplication queries in DuckDB SQL."""

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, other FROM links WHERE other < id
    UNION SELECT links.id, reached.other FROM links JOIN reached ON links.other = reached.id
        WHERE reached.other < links.id
),
components AS (SELECT id, min(other) AS smallest FROM reached GROUP BY id)"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
),
sets AS (SELECT doc_id, number, list_distinct(regexp_extract_all(lower(line), '[^ \t\v\f\r]+')) AS words FROM lines),
postings AS (SELECT doc_id, number, len(words) AS size, unnest(words) AS word FROM sets),
removed AS (
    SELECT DISTINCT x.doc_id, x.number, true AS is_removed
    FROM postings x JOIN postings y
        ON x.word = y.word AND x.size * 5 >= y.size * 4 AND y.size * 5 >= x.size * 4 AND x.doc_id >= y.doc_id
    WHERE x.doc_id > y.doc_id OR x.number > y.number
    GROUP BY x.doc_id, x.number, x.size, y.doc_id, y.number, y.size
    HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS text,
        count(*)::INT AS n_lines, list(number ORDER BY number) FILTER (is_removed) AS removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(removed_lines, []) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT x.id, y.id AS other FROM usable x, usable y
    WHERE x.id != y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.95
),{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, smallest IS NULL AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word, 1) OVER next, lead(word, 2) OVER next,
        lead(word, 3) OVER next, lead(word, 4) OVER next) AS shingle
    FROM (SELECT id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW next AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(length - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT x.id, y.id AS other FROM sized x JOIN sized y ON x.shingle = y.shingle AND x.id != y.id
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
),{_COMPONENTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.id = doc_id) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id, smallest IS NULL AS kept
FROM documents LEFT JOIN components ON id = doc_id
"""
