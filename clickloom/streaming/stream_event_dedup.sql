-- uses: export_rows
SELECT DISTINCT
    user_pseudo_id, event_timestamp, event_name, event_date, platform, stream_id, event_value_in_usd,
    COLUMNS('^(geo|device)_')
FROM export_rows
