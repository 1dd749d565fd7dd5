-- uses: export_rows
SELECT
    COLUMNS('^(shard_day|event_date|event_.*timestamp.*|event_name|event_value_in_usd|event_bundle_sequence_id)$'),
    COLUMNS('^(user_id|user_pseudo_id|user_first_touch_timestamp|stream_id|platform|is_active_user)$'),
    COLUMNS('^(batch|device|geo)_'),
    privacy_info.analytics_storage AS privacy_info_analytics_storage,
    privacy_info.ads_storage AS privacy_info_ads_storage,
    privacy_info.uses_transient_token AS privacy_info_uses_transient_token,
    user_ltv.revenue AS user_ltv_revenue,
    user_ltv.currency AS user_ltv_currency,
    entry.key AS event_params_key,
    entry.value.string_value AS event_params_value_string_value,
    entry.value.int_value AS event_params_value_int_value,
    entry.value.double_value AS event_params_value_double_value
FROM (SELECT *, unnest(list_resize(ifnull(event_params, []), greatest(len(event_params), 1))) AS entry FROM export_rows)
