-- uses: export_rows as input, dated_rows as delivered, merged_events, attributed_events
SELECT user_pseudo_id, event_timestamp, event_name, event_day, session_id, source, medium, campaign, user_id
FROM attributed_events
