-- uses: flat_rows as delivered, merged_events
SELECT * EXCLUDE (event_day) FROM merged_events
