SELECT
    event_params_key AS param_key,
    count(*) AS events,
    count(*) FILTER (texts > 0) AS with_text,
    count(*) FILTER (texts > 1) AS conflicting,
    max(texts) AS most_values
FROM (
    SELECT
        user_pseudo_id, event_timestamp, event_name, event_date, platform, stream_id, event_value_in_usd,
        COLUMNS('^(geo|device)_'), event_params_key, count(DISTINCT event_params_value_string_value) AS texts
    FROM flat_events
    WHERE event_params_key IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
