SELECT
    event_name,
    p.key AS param_key,
    count(*) AS entries,
    count(p.value.string_value) AS string_entries,
    count(p.value.int_value) AS int_entries,
    count(p.value.double_value) AS double_entries,
    count(*) FILTER (p.value.string_value IS NULL AND p.value.int_value IS NULL AND p.value.double_value IS NULL)
        AS empty_entries,
    count(DISTINCT p.value.string_value) AS distinct_strings,
    min(shard_day) AS first_shard,
    max(shard_day) AS last_shard
FROM (SELECT shard_day, event_name, unnest(event_params) AS p FROM raw_events)
WHERE p.key IS NOT NULL
GROUP BY ALL
