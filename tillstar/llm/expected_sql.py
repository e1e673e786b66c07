"""DuckDB reference queries for the deterministic parts of the corpus job results."""

_LOWER_ASCII = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_LOWER_ASCII} AS normalised FROM documents)
WINDOW same AS (PARTITION BY normalised)
"""

BIGRAM_COMPONENTS = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE WHEN len(words) < 2 THEN words
        ELSE [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words[:-2], words[2:])] END) AS shingle
    FROM split),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""
