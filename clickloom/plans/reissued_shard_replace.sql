SELECT
    shard_day,
    event_name,
    sum(greatest(len(event_params), 1))::BIGINT AS flat_rows,
    count(DISTINCT user_pseudo_id) AS visitors,
    reissued
FROM (
    SELECT *, false AS reissued FROM raw_events ANTI JOIN reissued_events USING (shard_day)
    UNION ALL BY NAME SELECT *, true AS reissued FROM reissued_events
)
GROUP BY ALL
