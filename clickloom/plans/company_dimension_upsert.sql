-- uses: flat_rows as input, dated_rows as delivered, merged_events, company_events
SELECT
    user_company,
    first(user_plan ORDER BY event_date_parsed DESC, event_timestamp DESC, user_plan DESC NULLS LAST) AS current_plan,
    min(event_date_parsed) AS first_seen,
    max(event_date_parsed) AS last_seen,
    count(*) AS lifetime_events,
    CASE count(is_new) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
FROM (SELECT * FROM event_facts UNION ALL BY NAME SELECT *, true AS is_new FROM company_events)
WHERE user_company IS NOT NULL
GROUP BY user_company
