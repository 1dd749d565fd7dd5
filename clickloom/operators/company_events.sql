-- `merged_events` as far as the company dimension needs them.
SELECT user_company, user_plan, event_day AS event_date_parsed, event_timestamp FROM merged_events
