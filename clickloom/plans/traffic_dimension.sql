SELECT
    traffic_sk,
    ifnull(traffic_source_source, '(direct)') AS source,
    ifnull(traffic_source_medium, '(none)') AS medium,
    ifnull(traffic_source_name, '(not set)') AS campaign,
    min(event_date_parsed) AS first_seen,
    max(event_date_parsed) AS last_seen,
    count(*) AS event_count
FROM event_facts
GROUP BY ALL
