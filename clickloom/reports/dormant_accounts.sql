-- uses: sheet_entries
SELECT *, ((SELECT max(event_date_parsed) FROM event_facts) - last_seen)::INT AS idle_days
FROM (
    SELECT company_key, account_tier, account_manager, max(event_date_parsed) AS last_seen
    FROM sheet_entries LEFT JOIN event_facts ON company_key = lower(trim(user_company, ' '))
    GROUP BY ALL
)
WHERE last_seen IS NULL OR last_seen <= (SELECT max(event_date_parsed) - 14 FROM event_facts)
