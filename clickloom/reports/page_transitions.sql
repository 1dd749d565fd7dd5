-- uses: page_moves
SELECT
    from_page,
    to_page,
    count(*) AS transitions,
    count(DISTINCT user_pseudo_id) AS visitors,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM page_moves
GROUP BY from_page, to_page
