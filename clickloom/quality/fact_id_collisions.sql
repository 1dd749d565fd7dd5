SELECT
    user_pseudo_id || event_timestamp || event_name AS id_text,
    count(*) AS events,
    sum(copies)::BIGINT AS deliveries
FROM (
    SELECT
        user_pseudo_id, event_timestamp, event_name, event_date, platform, stream_id, event_value_in_usd,
        geo.*, device.*, count(*) AS copies
    FROM raw_events
    GROUP BY ALL
)
WHERE id_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
