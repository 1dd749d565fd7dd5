SELECT
    ifnull(device.category, 'N/A') AS category,
    ifnull(device.operating_system, 'N/A') AS operating_system,
    ifnull(device.web_info_browser, 'N/A') AS browser,
    count(*) AS events,
    count(DISTINCT user_pseudo_id) AS visitors,
    ifnull(sum(engaged), 0)::BIGINT AS engaged_msec,
    avg(engaged) AS mean_engaged_msec,
    count(*) FILTER (depth >= 90) AS deep_scrolls
FROM (
    SELECT DISTINCT
        * EXCLUDE (shard_day),
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec']) AS engaged,
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'percent_scrolled']) AS depth
    FROM raw_events
)
GROUP BY ALL
