-- The pace of each visitor of the stored fact.
SELECT
    user_pseudo_id,
    count(*) AS moments,
    max(in_hour) AS peak_hour,
    count(DISTINCT hour(make_timestamp(event_timestamp)))::INT AS clock_hours,
    peak_hour >= 100 OR clock_hours = 24 AS flagged
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp RANGE 3599999999 PRECEDING) AS in_hour
    FROM (SELECT DISTINCT user_pseudo_id, event_timestamp FROM event_facts WHERE user_pseudo_id IS NOT NULL)
)
GROUP BY user_pseudo_id
