WITH reads AS (
    SELECT DISTINCT
        user_pseudo_id, event_date_parsed, page_url_clean AS page,
        count(DISTINCT user_pseudo_id) OVER (PARTITION BY page_url_clean) AS readers
    FROM event_facts
    WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND page_url_clean IS NOT NULL
)
SELECT
    a.page AS page_a,
    b.page AS page_b,
    count(DISTINCT user_pseudo_id) AS shared_readers,
    a.readers AS readers_a,
    b.readers AS readers_b,
    shared_readers / sqrt(a.readers * b.readers) AS cosine
FROM reads a JOIN reads b USING (user_pseudo_id, event_date_parsed)
WHERE a.page < b.page
GROUP BY a.page, b.page, a.readers, b.readers
HAVING shared_readers >= 2
