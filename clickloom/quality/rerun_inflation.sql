SELECT
    event_date_parsed AS event_day,
    sum(copies)::BIGINT AS stored_rows,
    count(*) AS events,
    count(*) FILTER (copies > 1) AS repeated_events,
    max(copies) AS most_copies,
    avg(copies) AS inflation
FROM (SELECT * EXCLUDE (user_id), count(*) AS copies FROM event_facts GROUP BY ALL)
GROUP BY ALL
