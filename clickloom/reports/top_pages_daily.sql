SELECT
    event_date_parsed AS event_day,
    (row_number() OVER (PARTITION BY event_date_parsed ORDER BY count(*) DESC, page_url_clean))::INT AS position,
    page_url_clean,
    count(*) AS pageviews,
    count(DISTINCT user_pseudo_id) AS readers,
    count(DISTINCT page_sk) AS page_keys
FROM event_facts
WHERE event_name = 'page_view' AND page_url_clean IS NOT NULL
GROUP BY event_date_parsed, page_url_clean
QUALIFY position <= 10
