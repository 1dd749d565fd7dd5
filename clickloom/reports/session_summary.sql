-- uses: export_rows
SELECT
    user_pseudo_id,
    session_id,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp,
    count(DISTINCT (event_timestamp, event_name)) AS events,
    count(DISTINCT event_timestamp) FILTER (event_name = 'page_view') AS pageviews,
    arg_max(page, (-event_timestamp, page)) AS landing_page,
    arg_max(page, (event_timestamp, page)) AS exit_page,
    arg_max(source, (-event_timestamp, source)) AS source
FROM (SELECT *, if(event_name = 'page_view', string_split(page_location, '?')[1], NULL) AS page FROM export_rows)
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
