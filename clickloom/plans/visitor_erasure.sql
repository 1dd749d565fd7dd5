WITH accounts AS (
    SELECT user_id FROM erasure_requests WHERE user_id <> ''
), naming_rows AS (
    SELECT user_pseudo_id, event_timestamp FROM flat_events
    WHERE user_id IN (FROM accounts)
        OR (event_params_key = 'user_id' AND event_params_value_string_value IN (FROM accounts))
), visitors AS (
    SELECT user_pseudo_id FROM erasure_requests WHERE user_pseudo_id <> ''
    UNION SELECT user_pseudo_id FROM naming_rows
    UNION SELECT user_pseudo_id FROM event_facts WHERE user_id IN (FROM accounts)
), flat AS (
    SELECT *, if(user_pseudo_id IS NULL,
        event_timestamp IN (SELECT event_timestamp FROM naming_rows WHERE user_pseudo_id IS NULL),
        user_pseudo_id IN (FROM visitors)) IS NOT true AS stays
    FROM flat_events
), facts AS (
    SELECT *,
        strftime(event_date_parsed, '%Y%m%d') AS day,
        (user_pseudo_id IN (FROM visitors)) IS NOT true AS stays,
        if(user_id IN (FROM accounts), NULL, user_id) AS account,
        (event_sk, sk_geo, device_sk, traffic_sk, user_company, user_plan, is_pro_user_flag) AS grain
    FROM event_facts
)
SELECT 'flat' AS table_name, shard_day AS day, count(*) AS total_before, count(*) FILTER (stays) AS total_after,
    count(DISTINCT user_pseudo_id) FILTER (stays) AS visitors_after,
    count(DISTINCT user_id) FILTER (stays) AS accounts_after
FROM flat GROUP BY shard_day
UNION ALL
SELECT 'fact', day, count(*), count(*) FILTER (stays),
    count(DISTINCT user_pseudo_id) FILTER (stays), count(DISTINCT account) FILTER (stays)
FROM facts GROUP BY day
UNION ALL
SELECT 'main_mart', day, count(DISTINCT grain), count(DISTINCT grain) FILTER (stays), NULL, NULL FROM facts GROUP BY day
UNION ALL
SELECT 'content_mart', day, count(*), count(*) FILTER (stays), NULL, NULL
FROM facts WHERE event_name = 'page_view' GROUP BY day
