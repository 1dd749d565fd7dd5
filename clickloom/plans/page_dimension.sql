-- uses: export_rows
SELECT surrogate_key(concat_ws('|', hostname, page_url_clean, page_path)) AS page_sk, *
FROM (
    SELECT
        ifnull(nullif(regexp_extract(page_location, '^https?://([^/]+)', 1), ''), 'N/A') AS hostname,
        ifnull(string_split(page_location, '?')[1], 'N/A') AS page_url_clean,
        ifnull(nullif(regexp_extract(page_location, 'https?://[^/]+(/[^\n]*)', 1), ''), 'N/A') AS page_path,
        count(*) AS row_count
    FROM export_rows
    GROUP BY ALL
)
