-- uses: stored_facts as facts, company_totals
SELECT * FROM company_totals
