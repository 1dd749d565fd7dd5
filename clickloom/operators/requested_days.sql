-- The shard that each start of the job asks for.
SELECT
    run_id,
    coalesce(
        nullif(run_date, ''),
        strftime(((started_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')::DATE - 1, '%Y%m%d')
    ) AS run_day
FROM run_requests
