-- uses: requested_days
SELECT
    run_id,
    run_day,
    count(shard_day) AS shard_rows,
    if(count(shard_day) > 0, 'ready', 'missing') AS status
FROM requested_days LEFT JOIN raw_events ON shard_day = run_day
GROUP BY run_id, run_day
