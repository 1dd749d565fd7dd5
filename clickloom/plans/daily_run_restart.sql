-- uses: export_rows as input, dated_rows as delivered, merged_events
SELECT
    event_day,
    count(*) AS fact_events,
    count(*) AS mart_events,
    count(*) FILTER (event_name = 'session_start') AS session_starts,
    count(*) FILTER (event_name = 'page_view') AS pageviews
FROM merged_events
GROUP BY ALL
