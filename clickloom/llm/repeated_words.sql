WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT *, min(doc_id) OVER same AS first_doc, max(doc_id) OVER same AS last_doc
    FROM (
        SELECT doc_id, start, array_to_string(words[start:start + 12], ' ') AS sequence
        FROM (SELECT doc_id, words, unnest(range(1, len(words) - 11)) AS start FROM texts))
    WINDOW same AS (PARTITION BY sequence)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM windows WHERE first_doc < doc_id
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
), doubled AS (
    SELECT doc_id, start, 13::BIGINT AS size, md5(sequence) AS name FROM windows WHERE first_doc < last_doc
    UNION ALL
    SELECT one.doc_id, one.start, 2 * one.size, md5(one.name || next.name)
    FROM doubled AS one JOIN doubled AS next ON next.doc_id = one.doc_id AND next.start = one.start + one.size
), longest AS (
    SELECT doc_id, max(size) AS size
    FROM (FROM doubled QUALIFY min(doc_id) OVER (PARTITION BY name) < doc_id)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256,
    coalesce(size, 0) AS longest_repeat
FROM texts LEFT JOIN kept USING (doc_id) LEFT JOIN longest USING (doc_id)
