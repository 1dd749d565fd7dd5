-- The fact of `attributed_events`.
WITH pages AS (
    SELECT
        *,
        nullif(regexp_extract(page_location, '^https?://([^/]+)', 1), '') AS hostname,
        string_split(page_location, '?')[1] AS page_url_clean,
        nullif(regexp_extract(page_location, 'https?://[^/]+(/[^\n]*)', 1), '') AS page_path
    FROM attributed_events
)
SELECT
    surrogate_key(user_pseudo_id || event_timestamp || event_name) AS fact_id,
    surrogate_key(
        concat_ws('|', ifnull(source, '(direct)'), ifnull(medium, '(none)'), ifnull(campaign, '(not set)'))
    ) AS traffic_sk,
    surrogate_key(array_to_string([ifnull(part, 'N/A') FOR part IN place], '|')) AS sk_geo,
    surrogate_key(array_to_string([ifnull(part, 'N/A') FOR part IN device], '|')) AS device_sk,
    surrogate_key(ifnull(event_name, 'Unknown')) AS event_sk,
    surrogate_key(array_to_string([ifnull(part, 'N/A') FOR part IN page], '|')) AS page_sk,
    event_date AS date_sk,
    user_id, user_company, user_plan, is_pro_user_flag,
    event_day AS event_date_parsed,
    event_timestamp,
    make_timestamp(event_timestamp) AS event_ts_utc,
    user_pseudo_id, platform, stream_id, event_name, event_value_in_usd,
    source AS traffic_source_source,
    medium AS traffic_source_medium,
    campaign AS traffic_source_name,
    COLUMNS('^geo_'),
    page_url_clean,
    hostname
FROM (
    SELECT
        *,
        list_value(*COLUMNS('^geo_')) AS place,
        list_value(*COLUMNS('^device_')) AS device,
        [hostname, page_url_clean, page_path] AS page
    FROM pages
)
