WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x09-\x0D [:punct:]]+') AS terms FROM documents
), postings AS (
    SELECT doc_id, length, term, count(*) AS times, count(*) OVER (PARTITION BY term) AS frequency
    FROM (SELECT doc_id, len(terms) AS length, unnest(terms) AS term FROM texts)
    GROUP BY doc_id, length, term
), impacts AS (
    SELECT doc_id, term,
        ln(1 + (documents - frequency + 0.5) / (frequency + 0.5))
            * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * length / mean_length)) AS impact
    FROM postings, (SELECT count(*) AS documents, avg(len(terms)) AS mean_length FROM texts)
), scores AS (
    SELECT queries.doc_id AS query_id, impacts.doc_id, sum(ceil(impact * 2 ** 30) / 2 ** 30) AS score
    FROM postings AS queries JOIN impacts USING (term)
    WHERE queries.doc_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
QUALIFY rank <= 10
