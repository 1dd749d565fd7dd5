WITH visits AS (
    SELECT DISTINCT
        user_pseudo_id, event_date_parsed AS day, min(event_date_parsed) OVER (PARTITION BY user_pseudo_id) AS first_day
    FROM event_facts
)
SELECT
    event_day,
    count(DISTINCT user_pseudo_id) FILTER (day = event_day) AS visitors_1d,
    count(DISTINCT user_pseudo_id) FILTER (day > event_day - 7) AS visitors_7d,
    count(DISTINCT user_pseudo_id) AS visitors_28d,
    count(DISTINCT user_pseudo_id) FILTER (first_day = event_day) AS new_visitors
FROM (SELECT DISTINCT day AS event_day FROM visits) JOIN visits ON day BETWEEN event_day - 27 AND event_day
GROUP BY ALL
