-- The flat table with each row's parameter in a column of its own, and its date if that is valid.
SELECT
    *,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
        THEN try_strptime(event_date, '%Y%m%d')::DATE END AS event_day,
    if(param = 'ga_session_id', number, NULL) AS session_id,
    if(param = 'source', text, NULL) AS source,
    if(param = 'medium', text, NULL) AS medium,
    if(param = 'campaign', text, NULL) AS campaign,
    if(param = 'user_id', text, NULL) AS user_id_param,
    if(param = 'company', text, NULL) AS user_company,
    if(param = 'plan', text, NULL) AS user_plan,
    if(param = 'is_pro', text, NULL) AS is_pro_user_flag,
    if(param = 'page_location', text, NULL) AS page_location
FROM (
    SELECT
        *,
        event_params_key AS param,
        event_params_value_string_value AS text,
        coalesce(
            event_params_value_int_value, try_cast(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
        ) AS number
    FROM flat_events
)
