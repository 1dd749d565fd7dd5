WITH purchases AS (
    SELECT user_pseudo_id, event_timestamp, max(event_value_in_usd) AS value_usd
    FROM event_facts
    WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    GROUP BY ALL
), touches AS (
    SELECT user_pseudo_id AS visitor, event_timestamp AS touched_at, traffic_source_source AS source
    FROM event_facts
    WHERE traffic_source_source <> '(direct)'
)
SELECT
    purchases.*,
    ifnull(arg_max(source, (-touched_at, source)), '(direct)') AS first_source,
    ifnull(arg_max(source, (touched_at, source)), '(direct)') AS last_source,
    count(DISTINCT source) AS sources
FROM purchases
LEFT JOIN touches ON visitor = user_pseudo_id AND touched_at BETWEEN event_timestamp - 2592000000000 AND event_timestamp
GROUP BY ALL
