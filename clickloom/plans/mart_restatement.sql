WITH current_rows AS (
    SELECT * FROM raw_events ANTI JOIN reissued_events USING (shard_day)
    UNION ALL BY NAME SELECT * FROM reissued_events
), current_events AS (
    SELECT
        user_pseudo_id, event_timestamp, event_name, event_date, platform, stream_id, event_value_in_usd,
        geo.*, device.*,
        max(list_max([p.value.string_value FOR p IN event_params IF p.key = 'company'])) AS user_company
    FROM current_rows
    WHERE regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
    GROUP BY ALL
)
SELECT
    try_strptime(event_date, '%Y%m%d')::DATE AS event_day, event_name, user_company,
    count(*) AS event_count,
    count(DISTINCT user_pseudo_id) AS unique_users
FROM current_events
WHERE event_day IS NOT NULL
GROUP BY ALL
