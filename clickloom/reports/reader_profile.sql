SELECT
    user_id,
    count(DISTINCT user_pseudo_id) AS visitors,
    min(event_date_parsed) AS first_seen,
    max(event_date_parsed) AS last_seen,
    count(DISTINCT event_date_parsed) AS active_days,
    count(DISTINCT (user_pseudo_id, event_timestamp)) FILTER (event_name = 'page_view') AS pageviews,
    arg_max(user_company, (event_timestamp, user_company)) AS user_company,
    arg_max(user_plan, (event_timestamp, user_plan)) AS user_plan
FROM event_facts
WHERE user_id IS NOT NULL AND user_pseudo_id IS NOT NULL
GROUP BY ALL
