-- uses: export_rows
SELECT
    shard_day,
    lag_days,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY shard_day) AS share,
    make_timestamp(min(event_timestamp)) AS earliest_utc,
    make_timestamp(max(event_timestamp)) AS latest_utc
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(shard_day, '[0-9]{8}') AND shard_day >= '0001'
            THEN (try_strptime(shard_day, '%Y%m%d')::DATE - event_day)::INT END AS lag_days
    FROM export_rows
)
GROUP BY shard_day, lag_days
