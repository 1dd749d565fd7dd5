-- uses: visitor_pace
SELECT
    event_date_parsed AS event_day,
    count(*) AS events_before,
    count(*) FILTER (event_name = 'session_start') AS sessions_before,
    count(*) FILTER (flagged IS NOT true) AS events_after,
    count(*) FILTER (flagged IS NOT true AND event_name = 'session_start') AS sessions_after
FROM event_facts LEFT JOIN (
    SELECT user_pseudo_id, true AS flagged FROM visitor_pace WHERE peak_hour >= 100
    UNION
    SELECT user_pseudo_id, true FROM event_facts
    GROUP BY user_pseudo_id, make_timestamp(event_timestamp)::DATE
    HAVING count(DISTINCT hour(make_timestamp(event_timestamp))) = 24
) USING (user_pseudo_id)
GROUP BY ALL
