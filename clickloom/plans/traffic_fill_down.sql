-- uses: export_rows as delivered, merged_events, attributed_events
SELECT
    user_pseudo_id, session_id, event_timestamp, event_name,
    own_source, own_medium, own_campaign, source, medium, campaign
FROM attributed_events
