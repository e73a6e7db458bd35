"""Reference implementations of selected plans in plain DuckDB SQL. These are not designed to scale."""

LINE_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines FROM documents
), windows AS (
    SELECT doc_id, start, [trim(line, ' ' || chr(9) || chr(13)) FOR line IN lines[start:start + 2]] AS content
    FROM texts, unnest(range(1, len(lines) - 1)) AS starts(start)
), repeats AS (
    SELECT doc_id, start FROM windows WHERE content <> ['', '', '']
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), removed AS (
    SELECT doc_id, list(DISTINCT place) AS places
    FROM repeats, unnest(range(start, start + 3)) AS covered(place) GROUP BY doc_id
)
SELECT doc_id, len(lines) AS n_lines, coalesce(len(places), 0) AS n_removed,
    sha256(coalesce(array_to_string(
        list_filter(lines, lambda line, place: NOT coalesce(list_contains(places, place), false)), chr(10)
    ), '')) AS kept_sha256
FROM texts LEFT JOIN removed USING (doc_id)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 20 AS whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

SIMILAR_VECTOR_GROUPS_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, [coalesce(number, 0) FOR number IN embedding]::DOUBLE[] AS vector FROM embeddings
    WHERE len([1 FOR number IN embedding IF isfinite(number)]) = len(embedding)
        AND len([1 FOR number IN embedding IF number <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM vectors a, vectors b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
