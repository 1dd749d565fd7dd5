WITH described AS (
    SELECT
        'traffic_sk' AS key_name, traffic_sk AS key,
        [traffic_source_source, traffic_source_medium, traffic_source_name] AS parts
    FROM event_facts
    UNION ALL SELECT 'sk_geo', sk_geo, list_value(*COLUMNS('^geo_')) FROM event_facts
    UNION ALL SELECT 'event_sk', event_sk, [event_name] FROM event_facts
), judged AS (
    SELECT *, count(DISTINCT parts) OVER (PARTITION BY key_name, key) > 1 AS ambiguous FROM described
)
SELECT
    key_name,
    count(DISTINCT key) AS key_count,
    count(DISTINCT key) FILTER (ambiguous) AS ambiguous_keys,
    count(key) AS row_count,
    count(key) FILTER (ambiguous) AS ambiguous_rows
FROM unnest(['traffic_sk', 'sk_geo', 'event_sk']) AS names(key_name) LEFT JOIN judged USING (key_name)
GROUP BY ALL
