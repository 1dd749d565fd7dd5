-- uses: export_rows
SELECT *, bad_dates = 0 AS accepted, if(bad_dates = 0, row_count, 0) AS published_rows
FROM (
    SELECT
        shard_day,
        count(*) AS row_count,
        count(*) - count(event_day) AS bad_dates,
        count(*) - count(event_name) AS no_name,
        count(*) - count(user_pseudo_id) AS no_visitor,
        count(*) FILTER (ifnull(len(event_params), 0) = 0) AS no_params
    FROM export_rows
    GROUP BY ALL
)
