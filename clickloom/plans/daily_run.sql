-- uses: export_rows as input, dated_rows as delivered, merged_events
SELECT 'flat' AS table_name, ifnull(sum(greatest(len(event_params), 1)), 0)::BIGINT AS total FROM raw_events
UNION ALL SELECT 'fact', count(*) FROM merged_events
UNION ALL SELECT 'main_mart', count(*) FROM merged_events WHERE event_name = 'session_start'
UNION ALL SELECT 'content_mart', count(*) FROM merged_events WHERE event_name = 'page_view'
UNION ALL SELECT 'company_dimension', count(DISTINCT user_company) FROM merged_events
