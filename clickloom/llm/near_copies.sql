WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS start FROM texts WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL)
    JOIN sizes AS of_a ON of_a.doc_id = a JOIN sizes AS of_b ON of_b.doc_id = b
    WHERE 100 * common >= 85 * (of_a.n_shingles + of_b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
