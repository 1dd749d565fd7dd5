-- Each view that follows another of the same visitor within 30 minutes.
SELECT user_pseudo_id, lag(page_url_clean) OVER reading AS from_page, page_url_clean AS to_page
FROM (
    SELECT DISTINCT user_pseudo_id, event_timestamp, page_url_clean
    FROM event_facts
    WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND page_url_clean IS NOT NULL
)
WINDOW reading AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp, page_url_clean)
QUALIFY event_timestamp - lag(event_timestamp) OVER reading <= 1800000000
