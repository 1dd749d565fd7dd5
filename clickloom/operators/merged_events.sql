-- One row per event of `delivered`.
SELECT
    user_pseudo_id, event_timestamp, event_name, event_date, platform, stream_id, event_value_in_usd,
    COLUMNS('^geo_'),
    COLUMNS('^device_'),
    event_day,
    max(COLUMNS(['session_id', 'source', 'medium', 'campaign'])),
    max(COLUMNS(['user_id_param', 'user_company', 'user_plan', 'is_pro_user_flag', 'page_location']))
FROM delivered
GROUP BY ALL
