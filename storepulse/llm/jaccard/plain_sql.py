"""Reference implementation of the Jaccard join in DuckDB SQL, suitable only for small tables."""

GROUPS_OF_FOUR_WORD_SHINGLES_AT_85_PERCENT = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, place, word_count, concat_ws(' ', word, lead(word, 1) OVER onwards,
            lead(word, 2) OVER onwards, lead(word, 3) OVER onwards) AS shingle
        FROM (
            SELECT doc_id, len(words) AS word_count, unnest(words) AS word,
                   generate_subscripts(words, 1) AS place
            FROM texts
        )
        WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE place <= greatest(word_count - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
"""
