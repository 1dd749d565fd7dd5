-- uses: export_rows
SELECT
    user_pseudo_id,
    session_id,
    arg_max(source, (event_timestamp, source)) AS source,
    arg_max(medium, (event_timestamp, medium)) AS medium,
    arg_max(campaign, (event_timestamp, campaign)) AS campaign,
    max(event_timestamp) AS last_timestamp,
    count(*) AS row_count
FROM export_rows
GROUP BY ALL
