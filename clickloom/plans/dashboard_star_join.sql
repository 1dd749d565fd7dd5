-- uses: stored_facts as facts, labelled_views, company_totals
SELECT
    event_day, host, medium, country, current_plan,
    count(*) AS pageviews,
    count(DISTINCT nullif(company, 'N/A')) AS companies
FROM labelled_views
JOIN (SELECT page_sk, max(ifnull(hostname, 'N/A')) AS host FROM facts GROUP BY ALL) USING (page_sk)
JOIN (SELECT traffic_sk, max(ifnull(traffic_source_medium, '(none)')) AS medium FROM facts GROUP BY ALL) USING (traffic_sk)
JOIN (SELECT sk_geo, max(ifnull(geo_country, 'N/A')) AS country FROM facts GROUP BY ALL) USING (sk_geo)
LEFT JOIN company_totals ON user_company = nullif(company, 'N/A')
GROUP BY ALL
