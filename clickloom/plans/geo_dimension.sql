SELECT * EXCLUDE (user_pseudo_id), count(*) AS event_count, count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT sk_geo, ifnull(COLUMNS('^geo_'), 'N/A'), user_pseudo_id FROM event_facts)
GROUP BY ALL
