WITH daily AS (
    SELECT hostname, event_date_parsed AS event_day, count(*) AS views
    FROM event_facts
    WHERE event_name = 'page_view' AND hostname IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT
        hostname,
        unnest((SELECT generate_series(min(event_date_parsed), max(event_date_parsed), INTERVAL 1 DAY) FROM event_facts))
            ::DATE AS event_day
    FROM (SELECT DISTINCT hostname FROM daily)
), levels AS (
    SELECT hostname, event_day, ifnull(views, 0) AS pageviews, median(ifnull(views, 0)) OVER recent AS baseline
    FROM calendar LEFT JOIN daily USING (hostname, event_day)
    WINDOW recent AS (PARTITION BY hostname ORDER BY event_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 28
)
SELECT
    *,
    CASE WHEN pageviews > 2 * baseline THEN 'spike' WHEN 2 * pageviews < baseline THEN 'drop' ELSE 'normal' END AS state
FROM levels
