-- The nested export with its parameters, place and device as columns, and its date if that is valid.
SELECT
    *,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
        THEN try_strptime(event_date, '%Y%m%d')::DATE END AS event_day,
    list_max([
        coalesce(
            p.value.int_value,
            try_cast(regexp_extract(p.value.string_value, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
        ) FOR p IN event_params IF p.key = 'ga_session_id'
    ]) AS session_id,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'source']) AS source,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'medium']) AS medium,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'campaign']) AS campaign,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'user_id']) AS user_id_param,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'company']) AS user_company,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'plan']) AS user_plan,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'is_pro']) AS is_pro_user_flag,
    list_max([p.value.string_value FOR p IN event_params IF p.key = 'page_location']) AS page_location,
    geo.continent AS geo_continent,
    geo.sub_continent AS geo_sub_continent,
    geo.country AS geo_country,
    geo.region AS geo_region,
    geo.city AS geo_city,
    geo.metro AS geo_metro,
    device.category AS device_category,
    device.operating_system AS device_operating_system,
    device.operating_system_version AS device_operating_system_version,
    device.web_info_browser AS device_web_info_browser,
    device.browser AS device_browser,
    device.browser_version AS device_browser_version,
    device.language AS device_language,
    device.mobile_brand_name AS device_mobile_brand_name,
    device.mobile_model_name AS device_mobile_model_name
FROM raw_events
