WITH weeks AS (
    SELECT DISTINCT user_pseudo_id, date_trunc('week', event_date_parsed)::DATE AS week
    FROM event_facts
    WHERE user_pseudo_id IS NOT NULL
), cohorts AS (
    SELECT user_pseudo_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY user_pseudo_id
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INT AS weeks_later,
    count(*) AS visitors,
    cohort_size,
    count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_pseudo_id)
GROUP BY cohort_week, week, cohort_size
