-- uses: stored_facts as facts, company_totals
SELECT *, NULL::TEXT AS account_tier, NULL::TEXT AS market_segment, NULL::TEXT AS account_manager FROM company_totals
