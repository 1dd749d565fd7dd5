WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS gap
    FROM raw_events
    WHERE user_pseudo_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit
    FROM gaps
)
SELECT
    user_pseudo_id,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp,
    count(*) AS row_count,
    count(*) FILTER (event_name = 'page_view') AS pageviews
FROM numbered
GROUP BY user_pseudo_id, visit
