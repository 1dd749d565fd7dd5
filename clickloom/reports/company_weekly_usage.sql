-- uses: stored_facts as facts, labelled_views
WITH weeks AS (
    SELECT
        company AS user_company,
        date_trunc('week', event_day)::DATE AS week_start,
        count(*) AS pageviews,
        count(DISTINCT user_id) AS accounts
    FROM labelled_views
    WHERE user_pseudo_id IS NOT NULL AND company IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, ifnull(p.pageviews, 0) AS previous_pageviews, w.pageviews / p.pageviews AS growth
FROM weeks w LEFT JOIN weeks p ON p.user_company = w.user_company AND p.week_start = w.week_start - 7
