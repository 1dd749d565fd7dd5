SELECT
    user_pseudo_id,
    max(p.value.string_value) AS user_id,
    count(DISTINCT p.value.string_value) AS accounts,
    min(event_timestamp) AS first_signed_in
FROM (SELECT user_pseudo_id, event_timestamp, unnest(event_params) AS p FROM raw_events)
WHERE user_pseudo_id IS NOT NULL AND p.key = 'user_id' AND p.value.string_value IS NOT NULL
GROUP BY ALL
