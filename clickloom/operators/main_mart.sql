-- The main mart of `facts`.
SELECT
    event_date_parsed AS event_day, event_sk, sk_geo, device_sk, traffic_sk, user_company, user_plan, is_pro_user_flag,
    count(*) AS event_count,
    count(DISTINCT user_pseudo_id) AS unique_users,
    count(*) FILTER (event_name = 'session_start') AS session_starts
FROM facts
GROUP BY ALL
