-- uses: requested_days
SELECT shard_day, loads, folder_rows, loads * folder_rows AS table_rows
FROM (SELECT run_day AS shard_day, count(*) AS loads FROM requested_days GROUP BY ALL)
JOIN (SELECT shard_day, sum(greatest(len(event_params), 1))::BIGINT AS folder_rows FROM raw_events GROUP BY ALL)
    USING (shard_day)
