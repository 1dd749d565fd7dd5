SELECT
    (4 - bit_count(grouping(continent, country, region, city)))::INT AS level,
    continent, country, region, city,
    count(*) AS pageviews,
    count(DISTINCT user_pseudo_id) AS readers
FROM (
    SELECT user_pseudo_id, ifnull(COLUMNS('^geo_(.*)'), 'N/A') AS '\1' FROM event_facts WHERE event_name = 'page_view'
)
GROUP BY ROLLUP (continent, country, region, city)
HAVING count(*) > 0
