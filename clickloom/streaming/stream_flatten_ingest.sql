SELECT
    shard_day,
    entry.key AS event_params_key,
    count(*) AS flat_rows,
    count(entry.value.string_value) AS string_values,
    count(entry.value.int_value) AS int_values,
    count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT *, unnest(list_resize(ifnull(event_params, []), greatest(len(event_params), 1))) AS entry FROM raw_events)
GROUP BY ALL
