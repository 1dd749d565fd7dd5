-- The valid row of the account sheet for each company.
SELECT
    lower(trim(company, ' ')) AS company_key,
    sheet_row,
    nullif(trim(COLUMNS(['account_tier', 'market_segment', 'account_manager']), ' '), '')
FROM company_sheet
WHERE company_key <> ''
QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY edited_at DESC NULLS LAST, sheet_row DESC) = 1
