SELECT cohort_month, currency, count(*) AS visitors, sum(revenue) AS total_revenue, avg(revenue) AS mean_revenue
FROM (
    SELECT
        user_ltv.*,
        strftime(make_timestamp(min(user_first_touch_timestamp) OVER (PARTITION BY user_pseudo_id)), '%Y-%m')
            AS cohort_month
    FROM raw_events
    WHERE user_pseudo_id IS NOT NULL AND user_ltv.revenue IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_pseudo_id
        ORDER BY event_timestamp DESC, user_ltv.revenue DESC, user_ltv.currency DESC NULLS LAST
    )
)
GROUP BY ALL
