-- uses: stored_facts as facts, company_totals, sheet_entries
SELECT user_company, last_seen, lifetime_events, sheet_row, account_tier, market_segment, account_manager
FROM company_totals LEFT JOIN sheet_entries ON company_key = lower(trim(user_company, ' '))
