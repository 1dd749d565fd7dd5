-- uses: export_rows
SELECT
    shard_day,
    platform,
    CASE
        WHEN list_max(numbers) IS NOT NULL THEN 'int'
        WHEN session_id IS NOT NULL THEN 'text'
        WHEN len(numbers) > 0 THEN 'unreadable'
        ELSE 'absent'
    END AS origin,
    count(*) AS row_count,
    count(DISTINCT session_id || ' ' || user_pseudo_id) AS sessions
FROM (SELECT *, [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'] AS numbers FROM export_rows)
GROUP BY ALL
