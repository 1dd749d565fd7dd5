-- The content mart of `labelled_views`.
SELECT
    event_day, page_sk, traffic_sk, sk_geo,
    ifnull(company, 'N/A') AS user_company,
    ifnull(flag, 'false') AS is_pro_user_flag,
    count(*) AS pageviews,
    count(DISTINCT user_pseudo_id) AS unique_readers
FROM labelled_views
GROUP BY ALL
