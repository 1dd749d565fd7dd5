SELECT *, purchases / nullif(session_starts, 0) AS conversion_rate
FROM (
    SELECT
        event_date_parsed AS event_day,
        ifnull(traffic_source_source, '(direct)') AS source,
        ifnull(traffic_source_medium, '(none)') AS medium,
        ifnull(traffic_source_name, '(not set)') AS campaign,
        count(*) FILTER (event_name = 'session_start') AS session_starts,
        count(*) FILTER (event_name = 'page_view') AS pageviews,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        count(DISTINCT user_pseudo_id) AS visitors,
        ifnull(sum(event_value_in_usd) FILTER (event_name = 'purchase'), 0) AS revenue_usd
    FROM (SELECT DISTINCT * EXCLUDE (user_id) FROM event_facts)
    GROUP BY ALL
)
