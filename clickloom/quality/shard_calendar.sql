-- uses: export_rows
SELECT
    calendar_day,
    strftime(calendar_day, '%Y%m%d') AS date_sk,
    date_trunc('week', calendar_day)::DATE AS week_start,
    isodow(calendar_day)::INT AS weekday,
    (SELECT count(*) FROM raw_events WHERE event_date = strftime(calendar_day, '%Y%m%d')) AS event_rows,
    (SELECT count(*) FROM raw_events WHERE shard_day = strftime(calendar_day, '%Y%m%d')) AS shard_rows,
    strftime(calendar_day, '%Y%m%d') NOT IN (SELECT shard_day FROM raw_events) AS shard_missing
FROM (
    SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM export_rows
)
