WITH converts AS (
    SELECT
        user_pseudo_id,
        min(event_timestamp) FILTER (is_pro_user_flag = 'false') AS first_free_at,
        min(event_timestamp) FILTER (is_pro_user_flag = 'true') AS converted_at
    FROM event_facts
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY ALL
    HAVING first_free_at < converted_at
)
SELECT
    c.*,
    count(DISTINCT event_timestamp) AS pageviews_before,
    arg_max(page_url_clean, (event_timestamp, page_url_clean)) AS last_page
FROM converts c
LEFT JOIN event_facts f ON f.user_pseudo_id = c.user_pseudo_id AND event_name = 'page_view'
    AND event_timestamp >= first_free_at AND event_timestamp < converted_at
GROUP BY ALL
