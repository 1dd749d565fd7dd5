-- uses: export_rows
SELECT surrogate_key(concat_ws('|', *COLUMNS('^device_'))) AS device_sk, *
FROM (SELECT *, count(*) AS row_count FROM (SELECT ifnull(COLUMNS('^device_'), 'N/A') FROM export_rows) GROUP BY ALL)
