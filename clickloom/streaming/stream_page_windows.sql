-- uses: export_rows
SELECT window_start, page_url_clean, count(*) AS pageviews
FROM (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, make_timestamp(event_timestamp)) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        string_split(page_location, '?')[1] AS page_url_clean
    FROM export_rows
    WHERE event_name = 'page_view' AND page_location IS NOT NULL
)
GROUP BY ALL
