-- uses: export_rows
SELECT
    landing_page,
    count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS visitors,
    count(*) FILTER (pageviews = 1) AS bounces,
    avg(pageviews) AS mean_pageviews,
    avg(micros / 1e6) AS mean_seconds,
    avg((pageviews = 1)::INT) AS bounce_rate
FROM (
    SELECT
        arg_max(page, (-event_timestamp, page)) AS landing_page,
        user_pseudo_id,
        count(DISTINCT event_timestamp) FILTER (event_name = 'page_view') AS pageviews,
        max(event_timestamp) - min(event_timestamp) AS micros
    FROM (SELECT *, if(event_name = 'page_view', string_split(page_location, '?')[1], NULL) AS page FROM export_rows)
    WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY user_pseudo_id, session_id
)
WHERE landing_page IS NOT NULL
GROUP BY ALL
