SELECT shard_day, 'present' AS origin, count(*) AS flat_rows, count(DISTINCT user_pseudo_id) AS visitors
FROM flat_events
GROUP BY ALL
UNION ALL
SELECT shard_day, origin, sum(greatest(len(event_params), 1))::BIGINT, count(DISTINCT user_pseudo_id)
FROM (
    SELECT *, 'export' AS origin FROM raw_events ANTI JOIN reissued_events USING (shard_day)
    UNION ALL BY NAME SELECT *, 'reissue' AS origin FROM reissued_events
)
ANTI JOIN flat_events USING (shard_day)
GROUP BY ALL
