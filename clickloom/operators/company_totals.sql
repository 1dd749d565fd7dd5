-- One row per company of `facts`.
SELECT
    user_company,
    first(user_plan ORDER BY event_date_parsed DESC, event_timestamp DESC, user_plan DESC NULLS LAST) AS current_plan,
    min(event_date_parsed) AS first_seen,
    max(event_date_parsed) AS last_seen,
    count(*) AS lifetime_events
FROM facts
WHERE user_company IS NOT NULL
GROUP BY ALL
