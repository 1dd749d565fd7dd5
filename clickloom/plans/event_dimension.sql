SELECT
    event_sk,
    ifnull(event_name, 'Unknown') AS event_name,
    min(event_date_parsed) AS first_seen,
    max(event_date_parsed) AS last_seen,
    count(DISTINCT event_date_parsed) AS active_days,
    count(*) AS event_count
FROM event_facts
GROUP BY ALL
