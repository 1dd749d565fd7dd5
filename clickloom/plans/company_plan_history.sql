WITH days AS (
    SELECT user_company, event_date_parsed AS day, arg_max(user_plan, (event_timestamp, user_plan)) AS user_plan
    FROM event_facts
    WHERE user_company IS NOT NULL AND user_plan IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_company ORDER BY day)
            - row_number() OVER (PARTITION BY user_company, user_plan ORDER BY day) AS run
    FROM days
), periods AS (
    SELECT user_company, user_plan, run, min(day) AS valid_from, count(*) AS observed_days FROM runs GROUP BY ALL
)
SELECT
    user_company,
    (row_number() OVER history)::INT AS version,
    user_plan,
    valid_from,
    lead(valid_from) OVER history AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current,
    observed_days
FROM periods
WINDOW history AS (PARTITION BY user_company ORDER BY valid_from)
