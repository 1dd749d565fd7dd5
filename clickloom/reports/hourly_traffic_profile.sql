SELECT *, pageviews / sum(pageviews) OVER (PARTITION BY platform) AS share
FROM (
    SELECT
        platform,
        isodow(clock)::INT AS weekday,
        hour(clock)::INT AS local_hour,
        count(*) AS pageviews,
        count(DISTINCT user_pseudo_id) AS readers
    FROM (
        SELECT *, (make_timestamp(event_timestamp) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS clock
        FROM event_facts
        WHERE event_name = 'page_view'
    )
    GROUP BY ALL
)
