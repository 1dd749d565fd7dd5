SELECT run, table_name, route, total
FROM (
    SELECT
        run,
        count(event_timestamp) AS fact,
        count(*) FILTER (event_name = 'session_start') AS main_mart,
        count(*) FILTER (event_name = 'page_view') AS content_mart,
        count(DISTINCT user_company) AS company_dimension
    FROM (
        SELECT run, (SELECT max(event_date_parsed) FROM event_facts) - days_left_out AS last_day
        FROM (VALUES ('first', 1), ('stopped', 1), ('restarted', 0), ('repeated', 0)) AS runs(run, days_left_out))
    LEFT JOIN event_facts ON event_date_parsed <= last_day
    GROUP BY run
) UNPIVOT (total FOR table_name IN (fact, main_mart, content_mart, company_dimension)),
    (VALUES ('name'), ('folder')) AS routes(route)
